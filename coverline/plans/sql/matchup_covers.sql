-- Differences in form and the result against the spread, from week 5 on.
SELECT
    game_id, league_id, season, week, game_date, home_team, away_team,
    sack_diff, sack_ydiff, pens_diff, poss_diff, third_diff, turn_diff, pass_diff, rush_diff,
    market_lines.home_line, cover, push
FROM matchup_features JOIN market_lines USING (game_id) LEFT JOIN game_labels USING (game_id)
WHERE week >= 5
