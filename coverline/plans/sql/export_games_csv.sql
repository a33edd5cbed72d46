-- What both CSV layouts read back as: the games, with empty text turned into null.
SELECT
    unnest(['header', 'plain']) AS layout,
    * EXCLUDE (record_id, season, played) REPLACE (
        nullif(vegasline, '') AS vegasline,
        nullif(overunder, '') AS overunder,
        nullif(hpass_tot, '') AS hpass_tot,
        nullif(apass_tot, '') AS apass_tot,
        nullif(home_poss, '') AS home_poss,
        nullif(away_poss, '') AS away_poss
    )
FROM clean_games
