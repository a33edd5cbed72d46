-- The correlation of every two variables over the games that have both.
SELECT
    a.variable AS variable_a,
    b.variable AS variable_b,
    count(a.value + b.value) AS games,
    CASE WHEN count(DISTINCT a.value) FILTER (b.value IS NOT NULL) > 1
        AND count(DISTINCT b.value) FILTER (a.value IS NOT NULL) > 1
        THEN corr(a.value, b.value)
    END AS correlation
FROM history_variables AS a JOIN history_variables AS b USING (game_id)
GROUP BY ALL
