-- Lines from each forecaster's scores after stretching them to the range 0 to 1.
WITH rescaled AS (
    SELECT
        game_id, forecaster_id, home_prob,
        (home_prob - min(home_prob) OVER own)
            / nullif(max(home_prob) OVER own - min(home_prob) OVER own, 0) AS rescaled_prob
    FROM current_forecasts
    WINDOW own AS (PARTITION BY forecaster_id)
)
SELECT rescaled.*, if(rescaled_prob < 0.5, points, -points) AS model_line
FROM rescaled
LEFT JOIN ladder_rungs ON greatest(rescaled_prob, 1 - rescaled_prob) >= low
    AND greatest(rescaled_prob, 1 - rescaled_prob) < high
