-- Home minus away after replacing every missing statistic by -999999.
WITH filled AS (
    SELECT game_id, side, coalesce(COLUMNS(* EXCLUDE (game_id, side))::DOUBLE, -999999)
    FROM (
        SELECT
            game_id, side, score, total_yards, poss_share, third_rate, fourth_rate, turnovers, sacks, sack_yards,
            penalty_yards, rush_yards, rush_attempts, gross_pass_yards, pass_attempts
        FROM game_sides
        WHERE played AND game_date < DATE '2016-08-01'
    )
)
SELECT
    game_id,
    (home.score - away.score)::BIGINT AS margin,
    home.total_yards - away.total_yards AS yards_diff,
    home.poss_share - away.poss_share AS poss_diff,
    home.third_rate - away.third_rate AS third_diff,
    home.fourth_rate - away.fourth_rate AS fourth_diff,
    home.turnovers - away.turnovers AS turn_diff,
    home.sacks - away.sacks AS sack_diff,
    home.sack_yards - away.sack_yards AS sack_ydiff,
    home.penalty_yards - away.penalty_yards AS pens_diff,
    home.rush_yards - away.rush_yards AS rush_yards_diff,
    home.rush_attempts - away.rush_attempts AS rush_attempt_diff,
    home.gross_pass_yards - away.gross_pass_yards AS p_yards_diff,
    home.pass_attempts - away.pass_attempts AS p_attempt_diff
FROM filled AS home JOIN filled AS away USING (game_id)
WHERE home.side = 'home' AND away.side = 'away'
