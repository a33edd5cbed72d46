-- Home minus away in each played game's own box score.
SELECT
    game_id, home.league_id, home.season, home.game_date,
    home.sacks::DOUBLE - away.sacks AS sack_diff,
    home.sack_yards::DOUBLE - away.sack_yards AS sack_ydiff,
    home.penalty_yards::DOUBLE - away.penalty_yards AS pens_diff,
    home.poss_share::DOUBLE - away.poss_share AS poss_diff,
    home.third_rate::DOUBLE - away.third_rate AS third_diff,
    home.turnovers::DOUBLE - away.turnovers AS turn_diff,
    home.yards_per_pass::DOUBLE - away.yards_per_pass AS pass_diff,
    home.yards_per_carry::DOUBLE - away.yards_per_carry AS rush_diff,
    home.fourth_rate::DOUBLE - away.fourth_rate AS fourth_diff,
    home.total_yards::DOUBLE - away.total_yards AS yards_diff,
    home.net_pass_yards::DOUBLE - away.net_pass_yards AS net_pass_diff,
    home.rush_yards::DOUBLE - away.rush_yards AS rush_yards_diff,
    home.rush_attempts::DOUBLE - away.rush_attempts AS rush_attempt_diff,
    home.pass_attempts::DOUBLE - away.pass_attempts AS p_attempt_diff,
    home.gross_pass_yards::DOUBLE - away.gross_pass_yards AS p_yards_diff
FROM game_sides AS home JOIN game_sides AS away USING (game_id)
WHERE home.played AND home.side = 'home' AND away.side = 'away'
