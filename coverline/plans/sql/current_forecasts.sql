-- Each forecaster's last forecast of each game, without values that are not finite.
SELECT
    game_id,
    forecaster_id,
    forecast_id,
    if(isfinite(home_prob), home_prob, NULL) AS home_prob,
    if(isfinite(home_margin), home_margin, NULL) AS home_margin
FROM forecasts
QUALIFY row_number() OVER (PARTITION BY game_id, forecaster_id ORDER BY issued_at DESC, forecast_id DESC) = 1
