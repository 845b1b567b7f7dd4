WITH observed AS (
    SELECT forecaster, residual AS value FROM {{forecast_residuals}}
), ranges AS (
    SELECT
        forecaster, min(value) - if(min(value) = max(value), 0.5, 0) AS low,
        max(value) + if(min(value) = max(value), 0.5, 0) AS high
    FROM observed
    GROUP BY forecaster
), binned AS (
    -- Whole millionths keep a value on an edge from being rounded across it.
    SELECT
        forecaster, value,
        least(60, 1 + ((value - low) * 1e6)::HUGEINT * 60 // ((high - low) * 1e6)::HUGEINT) AS bin_no
    FROM observed JOIN ranges USING (forecaster)
)
SELECT
    forecaster, bin_no::INT AS bin_no,
    low + (high - low) * (bin_no - 1) / 60 AS bin_low, low + (high - low) * bin_no / 60 AS bin_high,
    count(value) AS n_rows
FROM (SELECT *, unnest(generate_series(1, 60)) AS bin_no FROM ranges) LEFT JOIN binned USING (forecaster, bin_no)
GROUP BY ALL
