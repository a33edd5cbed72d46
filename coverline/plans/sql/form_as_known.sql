-- Differences in form over the scrapes that were best on the morning of each game.
WITH known AS (
    SELECT game.game_id AS asked_id, sides.team = game.home_team AS at_home, sides.*
    FROM clean_games AS game
    JOIN scrape_sides AS sides
        ON sides.league_id = game.league_id AND sides.season = game.season
            AND sides.team IN (game.home_team, game.away_team)
    JOIN (SELECT DISTINCT record_id, scraped_at FROM valid_scrapes) AS seen ON seen.record_id = sides.record_id
    WHERE sides.played
        AND sides.game_id <> game.game_id
        AND sides.game_date < game.game_date - ((isodow(game.game_date) + 5) % 7)::INT
        AND seen.scraped_at < game.game_date
        AND NOT EXISTS (
            SELECT 1 FROM valid_scrapes AS rival
            WHERE rival.game_id = sides.game_id AND rival.played AND rival.scraped_at < game.game_date
                AND (rival.scraped_at, rival.record_id) > (seen.scraped_at, seen.record_id)
        )
)
SELECT
    game.game_id,
    game.game_date,
    count(*) FILTER (at_home) AS home_known_games,
    count(*) FILTER (NOT at_home) AS away_known_games,
    avg(rush_attempts) FILTER (at_home) - avg(rush_attempts) FILTER (NOT at_home) AS rush_attempt_diff,
    avg(turnovers) FILTER (at_home) - avg(turnovers) FILTER (NOT at_home) AS turn_diff,
    avg(total_yards) FILTER (at_home) - avg(total_yards) FILTER (NOT at_home) AS yards_diff,
    avg(third_rate) FILTER (at_home) - avg(third_rate) FILTER (NOT at_home) AS third_diff,
    avg(sacks) FILTER (at_home) - avg(sacks) FILTER (NOT at_home) AS sack_diff,
    avg(sack_yards) FILTER (at_home) - avg(sack_yards) FILTER (NOT at_home) AS sack_ydiff,
    avg(poss_share) FILTER (at_home) - avg(poss_share) FILTER (NOT at_home) AS poss_diff,
    avg(pass_attempts) FILTER (at_home) - avg(pass_attempts) FILTER (NOT at_home) AS p_attempt_diff
FROM clean_games AS game LEFT JOIN known ON known.asked_id = game.game_id
GROUP BY game.game_id, game.game_date
