-- The teams of each league season and their games on each side.
SELECT
    league_id,
    season,
    team,
    count(*) FILTER (side = 'home') AS home_games,
    count(*) FILTER (side = 'away') AS away_games
FROM game_sides
GROUP BY ALL
