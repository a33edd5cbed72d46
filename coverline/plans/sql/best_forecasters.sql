-- The forecaster with the best hit rate in each league season.
SELECT
    league_id,
    season,
    forecaster_id,
    graded,
    hits,
    hit_rate,
    count(*) OVER (PARTITION BY league_id, season) AS contenders
FROM hit_rates
QUALIFY row_number() OVER (PARTITION BY league_id, season ORDER BY hit_rate DESC, forecaster_id) = 1
