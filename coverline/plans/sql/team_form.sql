-- Each team's means over its earlier weeks, for every week in which it has a game.
WITH asked AS (
    SELECT DISTINCT league_id, season, team, week FROM team_games
)
SELECT
    asked.*,
    count(prior.game_id) AS prior_games,
    avg(COLUMNS(prior.* EXCLUDE (game_id, side, league_id, season, week, team, opponent, played)))
FROM asked LEFT JOIN team_games AS prior
    ON (prior.league_id, prior.season, prior.team) = (asked.league_id, asked.season, asked.team)
    AND prior.played AND prior.week < asked.week
GROUP BY asked.league_id, asked.season, asked.team, asked.week
