-- Gaussian kernel densities of total yards, with one kernel for every game and side.
WITH sides AS (
    SELECT own.side, (own.score > other.score)::INT AS won, own.total_yards::DOUBLE AS value
    FROM game_sides AS own JOIN game_sides AS other ON own.game_id = other.game_id AND own.side <> other.side
    WHERE own.total_yards IS NOT NULL
), kernels AS (
    SELECT *, max(value) OVER () AS largest, stddev_samp(value) OVER own * (count(*) OVER own) ** -0.2 AS width
    FROM sides
    WINDOW own AS (PARTITION BY side, won)
    QUALIFY count(DISTINCT value) OVER own > 1
), grid AS (
    SELECT *, largest * point / 99 AS yards FROM (SELECT *, unnest(range(100))::INT AS point FROM kernels)
)
SELECT side, won, point, yards, avg(exp(-pow((yards - value) / width, 2) / 2) / (width * sqrt(2 * pi()))) AS density
FROM grid
GROUP BY ALL
