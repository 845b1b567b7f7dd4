SELECT
    column_name,
    count(value) AS n_values,
    CASE WHEN count(value) < 3 THEN NULL WHEN min(value) = max(value) THEN 0 ELSE skewness(value) END AS skew
FROM {{main_measure_values}}
GROUP BY column_name
