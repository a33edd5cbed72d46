-- Each league's first twenty games from August 2016 on.
SELECT
    league_id,
    (row_number() OVER (PARTITION BY league_id ORDER BY game_date, game_id))::INT AS position,
    game_id, game_date, home_team, away_team, vegasline
FROM clean_games
WHERE game_date >= DATE '2016-08-01'
QUALIFY position <= 20
