-- One row per team and game, with its week and the 17 statistics.
SELECT
    game_id, side, league_id, season, week, team, opponent, played,
    score, total_yards, rush_yards, rush_attempts, net_pass_yards, gross_pass_yards, pass_attempts, sacks,
    sack_yards, turnovers, penalties, penalty_yards, third_rate, fourth_rate, poss_share, yards_per_carry,
    yards_per_pass
FROM game_sides JOIN game_weeks USING (game_id, league_id, season)
