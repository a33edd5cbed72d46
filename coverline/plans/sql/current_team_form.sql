-- Each team's means before the latest week of its league season, from 2016 on.
WITH asked AS (
    SELECT league_id, season, team, week
    FROM season_teams
    JOIN (SELECT league_id, season, max(week) AS week FROM game_weeks GROUP BY ALL) USING (league_id, season)
    WHERE season >= 2016
)
SELECT
    asked.*,
    count(prior.game_id) AS prior_games,
    avg(COLUMNS(prior.* EXCLUDE (game_id, side, league_id, season, week, team, opponent, played)))
FROM asked LEFT JOIN team_games AS prior
    ON (prior.league_id, prior.season, prior.team) = (asked.league_id, asked.season, asked.team)
    AND prior.played AND prior.week < asked.week
GROUP BY asked.league_id, asked.season, asked.team, asked.week
