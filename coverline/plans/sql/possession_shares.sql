-- Possession in hours and as shares in each played game.
SELECT
    game_id,
    home.poss_seconds / 3600 AS home_hours,
    away.poss_seconds / 3600 AS away_hours,
    home.poss_share AS home_share,
    away.poss_share AS away_share
FROM game_sides AS home JOIN game_sides AS away USING (game_id)
WHERE home.played AND home.side = 'home' AND away.side = 'away'
