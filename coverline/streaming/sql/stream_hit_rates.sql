-- Each forecaster's record by season, once all forecasts and results have arrived.
SELECT
    forecaster_id,
    season,
    count(pick) AS picks,
    count(hit) AS graded,
    picks - graded AS pending,
    count(*) FILTER (hit = 1) AS hits,
    avg(hit) AS hit_rate
FROM pick_sheet
GROUP BY forecaster_id, season
