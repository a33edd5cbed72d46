-- Ten equal-width bins for each main variable.
WITH grid AS (
    SELECT *, unnest(generate_series(1, 10))::INT AS bin FROM (SELECT DISTINCT variable, low, high FROM variable_bins)
)
SELECT
    variable,
    bin,
    low + (bin - 1) * (high - low) / 10 AS bin_low,
    bin_low + (high - low) / 10 AS bin_high,
    count(game_id) AS games
FROM grid LEFT JOIN variable_bins USING (variable, low, high, bin)
GROUP BY variable, bin, low, high
