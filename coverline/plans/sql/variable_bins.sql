-- The histogram bin of every value of the main variables.
WITH bounded AS (
    SELECT
        *,
        if(min(value) OVER own = max(value) OVER own, 0.5, 0) AS padding,
        min(value) OVER own - padding AS low,
        max(value) OVER own + padding AS high
    FROM history_variables
    WHERE main AND value IS NOT NULL
    WINDOW own AS (PARTITION BY variable)
)
SELECT *, least(10, 1 + floor((10 * (value - low)) / (high - low)))::INT AS bin FROM bounded
