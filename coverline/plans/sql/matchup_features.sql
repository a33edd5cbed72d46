-- The home team's form minus the away team's for every game.
SELECT
    game.game_id, game.league_id, game.season, weeks.week, game.game_date, game.home_team, game.away_team,
    home.prior_games AS home_prior_games,
    away.prior_games AS away_prior_games,
    home.sacks - away.sacks AS sack_diff,
    home.sack_yards - away.sack_yards AS sack_ydiff,
    home.penalty_yards - away.penalty_yards AS pens_diff,
    home.poss_share - away.poss_share AS poss_diff,
    home.third_rate - away.third_rate AS third_diff,
    home.turnovers - away.turnovers AS turn_diff,
    home.yards_per_pass - away.yards_per_pass AS pass_diff,
    home.yards_per_carry - away.yards_per_carry AS rush_diff,
    home.fourth_rate - away.fourth_rate AS fourth_diff,
    home.total_yards - away.total_yards AS yards_diff,
    home.net_pass_yards - away.net_pass_yards AS net_pass_diff,
    home.rush_yards - away.rush_yards AS rush_yards_diff,
    home.rush_attempts - away.rush_attempts AS rush_attempt_diff,
    home.pass_attempts - away.pass_attempts AS p_attempt_diff,
    home.gross_pass_yards - away.gross_pass_yards AS p_yards_diff
FROM clean_games AS game
JOIN game_weeks AS weeks USING (game_id)
JOIN team_form AS home
    ON (home.league_id, home.season, home.team, home.week) = (game.league_id, game.season, game.home_team, weeks.week)
JOIN team_form AS away
    ON (away.league_id, away.season, away.team, away.week) = (game.league_id, game.season, game.away_team, weeks.week)
