-- The errors of each forecaster's margins by season.
SELECT
    forecaster_id,
    season,
    count(*) AS games,
    avg((margin - home_margin) ** 2) AS mse,
    avg(abs(margin - home_margin)) AS mae,
    CASE WHEN count(DISTINCT margin) > 1 THEN 1 - mse / var_pop(margin) END AS r2
FROM current_forecasts JOIN clean_games USING (game_id) JOIN game_labels USING (game_id)
WHERE home_margin IS NOT NULL
GROUP BY forecaster_id, season
