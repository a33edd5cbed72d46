-- What became of the lines of each export.
WITH classes AS (
    SELECT
        file_id,
        CASE
            WHEN line = '' THEN 'empty'
            WHEN line = header THEN 'header'
            WHEN valid.played IS NULL THEN 'rejected'
            WHEN chosen.played IS NULL THEN 'superseded'
            WHEN chosen.played THEN 'played'
            ELSE 'unplayed'
        END AS class
    FROM export_lines
    LEFT JOIN valid_export_lines AS valid USING (file_id, line_no)
    LEFT JOIN load_game_files AS chosen USING (file_id, line_no)
)
SELECT
    file_id,
    league_id,
    count(class) AS total_lines,
    count(*) FILTER (class = 'empty') AS empty_lines,
    count(*) FILTER (class = 'header') AS header_lines,
    count(*) FILTER (class = 'rejected') AS rejected_lines,
    count(*) FILTER (class = 'superseded') AS superseded_lines,
    count(*) FILTER (class = 'played') AS played_lines,
    count(*) FILTER (class = 'unplayed') AS unplayed_lines
FROM game_files LEFT JOIN classes USING (file_id)
GROUP BY ALL
