-- Each game's quote taken apart, and the line signed for the home team.
WITH words AS (
    SELECT *, string_split(trim(vegasline, ' '), ' ') AS words, trim(overunder, ' ') AS total FROM clean_games
), quotes AS (
    SELECT
        *,
        regexp_full_match(words[-1], '[+-]?[0-9]+(\.[0-9]+)?') AS has_number,
        CASE WHEN has_number THEN nullif(trim(array_to_string(words[:-2], ' '), ' '), '') END AS favourite,
        CASE WHEN words = ['Pick'] THEN 0 WHEN has_number THEN try_cast(words[-1] AS DOUBLE) END AS quoted_line
    FROM words
)
SELECT
    game_id,
    favourite,
    quoted_line,
    CASE
        WHEN quoted_line = 0 THEN 0
        WHEN favourite = home_team THEN -abs(quoted_line)
        WHEN favourite = away_team THEN abs(quoted_line)
    END AS home_line,
    CASE WHEN regexp_full_match(total, '\+?[0-9]+(\.[0-9]+)?')
        THEN nullif(try_cast(total AS DOUBLE), 0) END AS market_total
FROM quotes
