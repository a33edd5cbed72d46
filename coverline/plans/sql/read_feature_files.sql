-- The complete examples in the feature files.
WITH files AS (
    SELECT *, regexp_split_to_array(file_text, '\r?\n') AS lines FROM feature_files
), lines AS (
    SELECT
        file_id,
        field_sep,
        [trim(name, ' ') FOR name IN string_split(lines[1], field_sep)] AS names,
        generate_subscripts(lines, 1)::INT AS line_no,
        unnest(lines) AS line
    FROM files
), numbers AS (
    SELECT
        *,
        [
            if(regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
                try_cast(field AS DOUBLE), NULL)
            FOR field IN string_split(line, field_sep)
        ] AS numbers
    FROM lines
), examples AS (
    SELECT
        file_id,
        line_no,
        numbers[list_position(names, 'class')] AS label,
        numbers[list_position(names, 'x1')] AS x1,
        numbers[list_position(names, 'x2')] AS x2,
        numbers[list_position(names, 'x3')] AS x3,
        numbers[list_position(names, 'x4')] AS x4,
        numbers[list_position(names, 'x5')] AS x5,
        numbers[list_position(names, 'x6')] AS x6,
        numbers[list_position(names, 'x7')] AS x7,
        numbers[list_position(names, 'x8')] AS x8
    FROM numbers
    WHERE line_no > 1 AND len(numbers) = len(names)
)
SELECT * FROM examples WHERE isfinite(COLUMNS('^(label|x.)$'))
