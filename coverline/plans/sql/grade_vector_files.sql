-- Each run's newest vectors matched by line number and graded.
WITH files AS (
    SELECT *, regexp_split_to_array(file_text, '\r?\n') AS pieces, if(pieces[-1] = '', pieces[:-2], pieces) AS lines
    FROM vector_files
    WHERE vector_name IN ('home_score', 'away_score', 'market_line', 'model_line')
    QUALIFY file_id = max(file_id) OVER (PARTITION BY run_id, vector_name)
), numbers AS (
    SELECT
        *,
        if(regexp_full_match(line, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
            try_cast(line AS DOUBLE), NULL) AS value
    FROM (SELECT run_id, vector_name, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line FROM files)
)
SELECT
    run_id,
    line_no,
    max(value) FILTER (vector_name = 'home_score' AND isfinite(value)) AS home_score,
    max(value) FILTER (vector_name = 'away_score' AND isfinite(value)) AS away_score,
    max(value) FILTER (vector_name = 'market_line' AND isfinite(value)) AS market_line,
    max(value) FILTER (vector_name = 'model_line' AND isfinite(value)) AS model_line,
    1 - (model_line > market_line)::INT AS pick,
    (home_score + market_line > away_score)::INT AS cover,
    (pick = cover)::INT AS hit
FROM numbers
GROUP BY run_id, line_no
