-- The margin and all features before August 2016, described for each season and favoured side.
WITH cells AS (
    SELECT * FROM (
        SELECT differentials.* EXCLUDE (game_id, league_id, game_date), margin::DOUBLE AS margin, home_win,
            CASE sign(home_line) WHEN -1 THEN 'home' WHEN 1 THEN 'away' ELSE 'none' END AS favoured
        FROM game_differentials AS differentials JOIN game_labels USING (game_id)
        WHERE game_date < DATE '2016-08-01'
    ) UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('margin|diff')))
)
SELECT
    season,
    favoured,
    variable,
    count(value) AS n,
    count(*) - count(value) AS missing,
    avg(value) AS mean,
    min(value) AS min_value,
    max(value) AS max_value,
    CASE WHEN count(DISTINCT value) > 1 THEN skewness(value) END AS skewness,
    CASE WHEN count(DISTINCT value) > 1 THEN kurtosis(value) END AS kurtosis,
    CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT home_win) FILTER (value IS NOT NULL) > 1
        THEN corr(value, home_win) END AS target_correlation
FROM cells
GROUP BY ALL
