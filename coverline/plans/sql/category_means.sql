-- The home win rate by season and turnover difference, with its normal 95% interval.
SELECT
    season,
    turn_diff::BIGINT AS turn_diff,
    count(*) AS games,
    avg(home_win) AS win_rate,
    win_rate - 1.96 * stddev_samp(home_win) / sqrt(games) AS ci_low,
    win_rate + 1.96 * stddev_samp(home_win) / sqrt(games) AS ci_high
FROM game_differentials JOIN game_labels USING (game_id)
WHERE turn_diff IS NOT NULL
GROUP BY 1, 2
