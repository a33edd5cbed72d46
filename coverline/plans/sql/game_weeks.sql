-- Each game's week, by counting the Tuesdays since its season's first game day one by one.
WITH dated AS (
    SELECT *, min(game_date) OVER (PARTITION BY league_id, season) AS first_date FROM clean_games
), entries AS (
    SELECT * FROM week_overrides
    WHERE week_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY league_id, game_date ORDER BY override_id DESC) = 1
)
SELECT
    game_id, league_id, season, game_date,
    (1 + len([d FOR d IN generate_series(first_date, game_date, INTERVAL 1 DAY) IF isodow(d) = 2]))::INT
        AS calendar_week,
    coalesce(week_no, calendar_week) AS week,
    week_no IS NOT NULL AS overridden
FROM dated LEFT JOIN entries USING (league_id, game_date)
