-- The variables by the strength of their correlation with the margin.
SELECT
    variable_a AS variable,
    correlation,
    abs(correlation) AS strength,
    (row_number() OVER (ORDER BY round(abs(correlation), 12) NULLS LAST, variable_a))::INT AS position
FROM correlation_matrix
WHERE variable_b = 'margin'
