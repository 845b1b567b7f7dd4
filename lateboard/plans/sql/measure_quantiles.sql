SELECT
    column_name, count(value) AS n_values,
    quantile_cont(value, 0.01) AS q01, quantile_cont(value, 0.05) AS q05,
    quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.75) AS q75,
    quantile_cont(value, 0.99) AS q99, quantile_cont(value, 0.995) AS q995
FROM {{measure_values}}
WHERE column_name SIMILAR TO '.*_delay|.*_time|taxi_.*|distance'
GROUP BY column_name
