-- The export lines that describe a game, typed, and blank where the game is unplayed.
WITH texts AS (
    SELECT *, [nullif(trim(field, ' '), '') FOR field IN fields] AS texts
    FROM export_lines
    WHERE line NOT IN ('', header) AND len(fields) = len(names)
), readings AS (
    SELECT
        *,
        [if(regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), try_cast(text AS DATE), NULL)
            FOR text IN texts] AS dates,
        [if(regexp_full_match(text, '-?[0-9]{1,9}'), try_cast(text AS INT), NULL) FOR text IN texts] AS counts,
        [
            if(regexp_full_match(text, '[-+.0-9eE]+')
                AND isfinite(try_cast(text AS DOUBLE)), try_cast(text AS DOUBLE), NULL)
            FOR text IN texts
        ] AS rates
    FROM texts
), games AS (
    SELECT
        league_id,
        dates[list_position(names, 'game_date')] AS game_date,
        texts[list_position(names, 'home_team')] AS home_team,
        texts[list_position(names, 'away_team')] AS away_team,
        year(game_date - INTERVAL 7 MONTH)::INT AS season,
        counts[list_position(names, 'home_score')] IS NOT NULL
            AND counts[list_position(names, 'away_score')] IS NOT NULL
            AND (
                texts[list_position(names, 'home_poss')] IS DISTINCT FROM '00:00'
                OR texts[list_position(names, 'away_poss')] IS DISTINCT FROM '00:00'
            ) AS played,
        exported_at,
        file_id,
        line_no,
        texts[list_position(names, 'vegasline')] AS vegasline,
        texts[list_position(names, 'overunder')] AS overunder,
        if(played, counts[list_position(names, 'home_score')], NULL) AS home_score,
        if(played, counts[list_position(names, 'away_score')], NULL) AS away_score,
        if(played, counts[list_position(names, 'home_oyds')], NULL) AS home_oyds,
        if(played, counts[list_position(names, 'away_oyds')], NULL) AS away_oyds,
        if(played, counts[list_position(names, 'home_rush')], NULL) AS home_rush,
        if(played, counts[list_position(names, 'away_rush')], NULL) AS away_rush,
        if(played, counts[list_position(names, 'hrush_att')], NULL) AS hrush_att,
        if(played, counts[list_position(names, 'arush_att')], NULL) AS arush_att,
        if(played, counts[list_position(names, 'home_pass')], NULL) AS home_pass,
        if(played, counts[list_position(names, 'away_pass')], NULL) AS away_pass,
        if(played, counts[list_position(names, 'home_sack')], NULL) AS home_sack,
        if(played, counts[list_position(names, 'away_sack')], NULL) AS away_sack,
        if(played, counts[list_position(names, 'hsack_yds')], NULL) AS hsack_yds,
        if(played, counts[list_position(names, 'asack_yds')], NULL) AS asack_yds,
        if(played, counts[list_position(names, 'home_turn')], NULL) AS home_turn,
        if(played, counts[list_position(names, 'away_turn')], NULL) AS away_turn,
        if(played, counts[list_position(names, 'home_pens')], NULL) AS home_pens,
        if(played, counts[list_position(names, 'away_pens')], NULL) AS away_pens,
        if(played, counts[list_position(names, 'hpens_yds')], NULL) AS hpens_yds,
        if(played, counts[list_position(names, 'apens_yds')], NULL) AS apens_yds,
        if(played, rates[list_position(names, 'home_third')], NULL) AS home_third,
        if(played, rates[list_position(names, 'away_third')], NULL) AS away_third,
        if(played, rates[list_position(names, 'home_four')], NULL) AS home_four,
        if(played, rates[list_position(names, 'away_four')], NULL) AS away_four,
        if(played, texts[list_position(names, 'hpass_tot')], NULL) AS hpass_tot,
        if(played, texts[list_position(names, 'apass_tot')], NULL) AS apass_tot,
        if(played, texts[list_position(names, 'home_poss')], NULL) AS home_poss,
        if(played, texts[list_position(names, 'away_poss')], NULL) AS away_poss
    FROM readings
)
SELECT * FROM games WHERE year(game_date) > 0 AND home_team <> away_team
