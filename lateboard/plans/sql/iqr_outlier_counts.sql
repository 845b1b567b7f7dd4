WITH observed AS {{box_measure_values}}, boxes AS (
    SELECT
        column_name, count(value) AS n_values, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.75) AS q75,
        q25 - 1.5 * (q75 - q25) AS low_fence, q75 + 1.5 * (q75 - q25) AS high_fence
    FROM observed
    GROUP BY column_name
)
SELECT boxes.*, count(*) FILTER (value < low_fence OR value > high_fence) AS n_outliers
FROM boxes JOIN observed USING (column_name)
GROUP BY ALL
