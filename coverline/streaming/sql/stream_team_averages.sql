-- Each team's means over all its played games of a season.
SELECT
    league_id,
    season,
    team,
    count(*) AS games,
    max(game_date) AS last_game_date,
    avg(score) AS score,
    avg(total_yards) AS total_yards,
    avg(rush_yards) AS rush_yards,
    avg(rush_attempts) AS rush_attempts,
    avg(net_pass_yards) AS net_pass_yards,
    avg(gross_pass_yards) AS gross_pass_yards,
    avg(pass_attempts) AS pass_attempts,
    avg(sacks) AS sacks,
    avg(sack_yards) AS sack_yards,
    avg(turnovers) AS turnovers,
    avg(penalties) AS penalties,
    avg(penalty_yards) AS penalty_yards,
    avg(third_rate) AS third_rate,
    avg(fourth_rate) AS fourth_rate,
    avg(poss_share) AS poss_share,
    avg(yards_per_carry) AS yards_per_carry,
    avg(yards_per_pass) AS yards_per_pass
FROM game_sides
WHERE played
GROUP BY ALL
