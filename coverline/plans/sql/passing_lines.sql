-- The five passing numbers of each side of a played game.
SELECT
    game_id,
    side,
    passing[1] AS completions,
    passing[2] AS attempts,
    passing[3] AS yards,
    passing[4] AS touchdowns,
    passing[5] AS interceptions
FROM game_sides
WHERE played
