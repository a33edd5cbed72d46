-- Every line of every CSV export with its fields, which are null if a quote is left open.
WITH files AS (
    SELECT *, regexp_split_to_array(file_text, '\r?\n') AS pieces, if(pieces[-1] = '', pieces[:-2], pieces) AS lines
    FROM game_files
), numbered AS (
    SELECT file_id, league_id, exported_at, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
    FROM files
), parsed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(line, '([^"]|"[^"]*")*') THEN [
            if(regexp_full_match(field, ' *"([^"]|"")*" *'), replace(trim(field, ' ')[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '((?:[^,"]|"[^"]*")*),', 1)
        ] END AS fields
    FROM numbered
)
SELECT parsed.*, first.line AS header, first.fields AS names
FROM parsed JOIN parsed AS first ON first.file_id = parsed.file_id AND first.line_no = 1
