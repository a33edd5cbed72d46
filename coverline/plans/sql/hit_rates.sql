-- Each forecaster's record against the spread by league season.
SELECT
    forecaster_id,
    league_id,
    season,
    count(*) AS graded,
    sum(hit)::BIGINT AS hits,
    sum(push)::BIGINT AS pushes,
    sum(pick)::BIGINT AS home_picks,
    sum(hit) / count(*) AS hit_rate,
    avg(hit) FILTER (push = 0) AS hit_rate_no_push
FROM pick_sheet
WHERE hit IS NOT NULL
GROUP BY ALL
