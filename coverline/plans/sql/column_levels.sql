-- Distinct and missing values of every raw field.
-- NaN is recognized by its text: DuckDB optimizes isnan() away when Parquet statistics show a finite range.
WITH fields AS (
    SELECT * EXCLUDE (record_id, game_id, league_id, scraped_at) REPLACE (
        if(home_third::VARCHAR LIKE '%nan', NULL, home_third + 0.0) AS home_third,
        if(away_third::VARCHAR LIKE '%nan', NULL, away_third + 0.0) AS away_third,
        if(home_four::VARCHAR LIKE '%nan', NULL, home_four + 0.0) AS home_four,
        if(away_four::VARCHAR LIKE '%nan', NULL, away_four + 0.0) AS away_four
    )
    FROM scraped_games
), counts AS (
    SELECT {'type': typeof(any_value(COLUMNS(*))), 'levels': count(DISTINCT COLUMNS(*)),
        'missing': count(*) - count(COLUMNS(*))}
    FROM fields
)
SELECT
    column_name,
    CASE found.type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE 'double' END AS data_type,
    found.levels AS levels,
    found.missing AS missing,
    (row_number() OVER (ORDER BY found.levels, column_name))::INT AS position
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE found)
