-- Margin, winner and result against the spread of each played game.
SELECT
    game_id,
    home_score::BIGINT - away_score AS margin,
    away_score::BIGINT - home_score AS result_line,
    (home_score > away_score)::INT AS home_win,
    home_line,
    (home_score + home_line > away_score)::INT AS cover,
    (home_score + home_line = away_score)::INT AS push
FROM clean_games JOIN market_lines USING (game_id)
WHERE played
