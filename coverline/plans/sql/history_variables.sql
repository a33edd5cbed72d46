-- The margin and twelve features of each game before August 2016, one row per value, nulls included.
SELECT game_id, variable, value, variable NOT IN ('fourth_diff', 'pens_diff', 'rush_yards_diff', 'p_yards_diff') AS main
FROM (
    SELECT differentials.*, margin::DOUBLE AS margin
    FROM game_differentials AS differentials JOIN game_labels USING (game_id)
    WHERE game_date < DATE '2016-08-01'
) UNPIVOT INCLUDE NULLS (
    value FOR variable IN (
        margin, rush_attempt_diff, turn_diff, yards_diff, third_diff, sack_diff, sack_ydiff, poss_diff, p_attempt_diff,
        fourth_diff, pens_diff, rush_yards_diff, p_yards_diff
    )
)
