WITH observed AS {{box_measure_values}}, capped AS (
    SELECT column_name, cap, if(value > cap, cap, value) AS value
    FROM observed
    JOIN (SELECT column_name, quantile_cont(value, 0.995) AS cap FROM observed GROUP BY ALL) USING (column_name)
), boxes AS (
    SELECT
        column_name, cap,
        quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75
    FROM capped
    GROUP BY ALL
), whiskers AS (
    SELECT
        boxes.*,
        least(q25, min(value) FILTER (value >= q25 - 1.5 * (q75 - q25))) AS whisker_low,
        greatest(q75, max(value) FILTER (value <= q75 + 1.5 * (q75 - q25))) AS whisker_high
    FROM boxes JOIN capped USING (column_name)
    GROUP BY boxes.column_name, boxes.cap, q25, q50, q75
)
SELECT whiskers.*, count(*) FILTER (value < whisker_low OR value > whisker_high) AS n_beyond
FROM whiskers JOIN capped USING (column_name)
GROUP BY ALL
