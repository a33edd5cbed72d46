-- The scrapes with a real date and two different teams, typed, and blank where the game is unplayed.
WITH typed AS (
    SELECT
        * REPLACE (
            CASE WHEN regexp_full_match(trim(game_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(trim(game_date, ' ') AS DATE) END AS game_date,
            trim(home_team, ' ') AS home_team,
            trim(away_team, ' ') AS away_team
        ),
        home_score IS NOT NULL AND away_score IS NOT NULL
            AND NOT coalesce(home_poss = '00:00' AND away_poss = '00:00', false) AS played
    FROM scraped_games
)
SELECT
    game_id, record_id, league_id, scraped_at, year(game_date - INTERVAL 7 MONTH)::INT AS season, played,
    game_date, home_team, away_team, vegasline, overunder,
    if(played, home_score, NULL) AS home_score,
    if(played, away_score, NULL) AS away_score,
    if(played, home_oyds, NULL) AS home_oyds,
    if(played, away_oyds, NULL) AS away_oyds,
    if(played, home_rush, NULL) AS home_rush,
    if(played, away_rush, NULL) AS away_rush,
    if(played, hrush_att, NULL) AS hrush_att,
    if(played, arush_att, NULL) AS arush_att,
    if(played, home_pass, NULL) AS home_pass,
    if(played, away_pass, NULL) AS away_pass,
    if(played, home_sack, NULL) AS home_sack,
    if(played, away_sack, NULL) AS away_sack,
    if(played, hsack_yds, NULL) AS hsack_yds,
    if(played, asack_yds, NULL) AS asack_yds,
    if(played, home_turn, NULL) AS home_turn,
    if(played, away_turn, NULL) AS away_turn,
    if(played, home_pens, NULL) AS home_pens,
    if(played, away_pens, NULL) AS away_pens,
    if(played, hpens_yds, NULL) AS hpens_yds,
    if(played, apens_yds, NULL) AS apens_yds,
    if(played AND isfinite(home_third), home_third, NULL) AS home_third,
    if(played AND isfinite(away_third), away_third, NULL) AS away_third,
    if(played AND isfinite(home_four), home_four, NULL) AS home_four,
    if(played AND isfinite(away_four), away_four, NULL) AS away_four,
    if(played, hpass_tot, NULL) AS hpass_tot,
    if(played, apass_tot, NULL) AS apass_tot,
    if(played, home_poss, NULL) AS home_poss,
    if(played, away_poss, NULL) AS away_poss
FROM typed
WHERE year(game_date) > 0 AND home_team <> '' AND away_team <> '' AND home_team <> away_team
