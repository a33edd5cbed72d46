-- The rules that each side of a played game breaks.
WITH sides AS (
    SELECT
        *,
        net_pass_yards - (gross_pass_yards::BIGINT - sack_yards) AS passing_gap,
        total_yards - (net_pass_yards::BIGINT + rush_yards) AS yards_gap
    FROM game_sides
    WHERE played
), findings AS (
    SELECT *, 'passing_line' AS rule, NULL::BIGINT AS gap FROM sides WHERE passing IS NULL
    UNION ALL SELECT *, 'clock', NULL FROM sides WHERE poss_seconds IS NULL
    UNION ALL SELECT *, 'net_passing', passing_gap FROM sides WHERE passing_gap <> 0
    UNION ALL SELECT *, 'total_yards', yards_gap FROM sides WHERE yards_gap <> 0
    UNION ALL SELECT *, 'rate_range', NULL FROM sides WHERE third_rate NOT BETWEEN 0
        AND 1 OR fourth_rate NOT BETWEEN 0 AND 1
)
SELECT game_id, side, rule, league_id, team, gap FROM findings
