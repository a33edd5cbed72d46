-- Confusion counts of each forecaster and season.
SELECT
    forecaster_id,
    season,
    count(*) AS games,
    count(*) FILTER (home_prob > 0.5 AND home_score > away_score) AS true_home,
    count(*) FILTER (home_prob > 0.5 AND home_score <= away_score) AS false_home,
    count(*) FILTER (home_prob <= 0.5 AND home_score > away_score) AS false_away,
    count(*) FILTER (home_prob <= 0.5 AND home_score <= away_score) AS true_away,
    (true_home + true_away) / games AS accuracy
FROM current_forecasts JOIN clean_games USING (game_id)
WHERE played AND home_prob IS NOT NULL
GROUP BY forecaster_id, season
