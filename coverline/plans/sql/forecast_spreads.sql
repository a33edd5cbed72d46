-- Current forecasts as half-point home lines.
SELECT game_id, forecaster_id, forecast_id, home_prob, if(home_prob < 0.5, points, -points) AS model_line
FROM current_forecasts
LEFT JOIN ladder_rungs ON greatest(home_prob, 1 - home_prob) >= low AND greatest(home_prob, 1 - home_prob) < high
