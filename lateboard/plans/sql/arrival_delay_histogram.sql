WITH observed AS (
    SELECT least(greatest(arrival_delay, -60), 180) AS value FROM {{clean_flights}}
), ranges AS (
    SELECT
        min(value) - if(min(value) = max(value), 0.5, 0) AS low,
        max(value) + if(min(value) = max(value), 0.5, 0) AS high
    FROM observed
    HAVING count(*) > 0
), binned AS (
    -- Whole millionths keep a value on an edge from being rounded across it.
    SELECT least(100, 1 + ((value - low) * 1e6)::HUGEINT * 100 // ((high - low) * 1e6)::HUGEINT) AS bin_no, value
    FROM (SELECT value, (SELECT low FROM ranges) AS low, (SELECT high FROM ranges) AS high FROM observed)
)
SELECT
    bin_no::INT AS bin_no,
    low + (high - low) * (bin_no - 1) / 100 AS bin_low, low + (high - low) * bin_no / 100 AS bin_high,
    count(value) AS n_rows
FROM (SELECT *, unnest(generate_series(1, 100)) AS bin_no FROM ranges) LEFT JOIN binned USING (bin_no)
GROUP BY ALL
