-- The chosen line of each exported game, and how many valid lines describe the game.
SELECT
    league_id,
    game_date,
    home_team,
    away_team,
    played,
    home_score,
    away_score,
    vegasline,
    file_id,
    line_no,
    sightings
FROM load_game_files
NATURAL JOIN (SELECT league_id, game_date, home_team, away_team, count(*) AS sightings
    FROM valid_export_lines GROUP BY ALL)
