-- Span and coverage of each league season.
SELECT
    league_id,
    season,
    min(game_date) AS first_date,
    max(game_date) AS last_date,
    max(game_date) FILTER (played) AS last_played_date,
    count(*) AS games,
    count(*) FILTER (played) AS played_games
FROM clean_games
GROUP BY ALL
