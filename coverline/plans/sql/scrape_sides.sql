-- Both sides of every valid scrape under side-neutral names, with the packed figures unpacked.
WITH scrapes AS (
    SELECT DISTINCT * FROM valid_scrapes
), stacked AS (
    SELECT
        record_id, game_id, league_id, season, game_date, played, 'home' AS side, home_team AS team,
        away_team AS opponent,
        home_score AS score, home_oyds AS total_yards, home_rush AS rush_yards, hrush_att AS rush_attempts,
        home_pass AS net_pass_yards, home_sack AS sacks, hsack_yds AS sack_yards, home_turn AS turnovers,
        home_pens AS penalties, hpens_yds AS penalty_yards, home_third AS third_rate, home_four AS fourth_rate,
        hpass_tot AS passing_line, home_poss AS clock
    FROM scrapes
    UNION ALL
    SELECT
        record_id, game_id, league_id, season, game_date, played, 'away', away_team, home_team,
        away_score, away_oyds, away_rush, arush_att, away_pass, away_sack, asack_yds, away_turn, away_pens,
        apens_yds, away_third, away_four, apass_tot, away_poss
    FROM scrapes
), unpacked AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(trim(passing_line, ' '), '([0-9]{1,9}-){2}(-|neg)?[0-9]{1,9}(-[0-9]{1,9}){2}')
            THEN [try_cast(replace(part, 'neg', '-') AS INT)
                FOR part IN string_split(replace(passing_line, '--', '-neg'), '-')]
        END AS passing,
        CASE WHEN regexp_full_match(trim(clock, ' '), '[0-9]{1,2}:[0-5][0-9]')
            THEN 60 * try_cast(split_part(clock, ':', 1) AS INT) + try_cast(split_part(clock, ':', 2) AS INT)
        END AS poss_seconds
    FROM stacked
)
SELECT
    own.*,
    own.passing[3] AS gross_pass_yards,
    own.passing[2] AS pass_attempts,
    own.poss_seconds / nullif(own.poss_seconds + other.poss_seconds, 0) AS poss_share,
    own.rush_yards / nullif(own.rush_attempts, 0) AS yards_per_carry,
    own.passing[3] / nullif(own.passing[2], 0) AS yards_per_pass
FROM unpacked AS own JOIN unpacked AS other ON own.record_id = other.record_id AND own.side <> other.side
