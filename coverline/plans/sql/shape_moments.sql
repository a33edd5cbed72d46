-- Sample skewness and excess kurtosis of the main variables.
SELECT
    variable,
    count(value) AS n,
    avg(value) AS mean,
    CASE WHEN count(DISTINCT value) > 1 THEN skewness(value) END AS skewness,
    CASE WHEN count(DISTINCT value) > 1 THEN kurtosis(value) END AS kurtosis
FROM history_variables
WHERE main
GROUP BY variable
