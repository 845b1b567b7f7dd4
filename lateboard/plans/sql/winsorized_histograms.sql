WITH present AS (
    SELECT * FROM {{main_measure_values}} WHERE value IS NOT NULL
), observed AS (
    SELECT column_name, least(greatest(value, bounds[1]), bounds[2]) AS value
    FROM present
    JOIN (SELECT column_name, quantile_cont(value, [0.01, 0.99]) AS bounds FROM present GROUP BY ALL)
        USING (column_name)
), ranges AS (
    SELECT
        column_name, min(value) - if(min(value) = max(value), 0.5, 0) AS low,
        max(value) + if(min(value) = max(value), 0.5, 0) AS high
    FROM observed
    GROUP BY column_name
), binned AS (
    -- Whole millionths keep a value on an edge from being rounded across it.
    SELECT
        column_name, value,
        least(60, 1 + ((value - low) * 1e6)::HUGEINT * 60 // ((high - low) * 1e6)::HUGEINT) AS bin_no
    FROM observed JOIN ranges USING (column_name)
)
SELECT
    column_name, bin_no::INT AS bin_no,
    low + (high - low) * (bin_no - 1) / 60 AS bin_low, low + (high - low) * bin_no / 60 AS bin_high,
    count(value) AS n_rows
FROM (SELECT *, unnest(generate_series(1, 60)) AS bin_no FROM ranges) LEFT JOIN binned USING (column_name, bin_no)
GROUP BY ALL
