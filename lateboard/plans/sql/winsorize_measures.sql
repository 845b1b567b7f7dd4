WITH clean AS {{clean_flights}}, stacked AS (
    UNPIVOT (SELECT row_id, COLUMNS('^(departure_delay|arrival_delay|distance|.*_time|taxi_.*)$')::DOUBLE FROM clean)
    ON COLUMNS(* EXCLUDE (row_id)) INTO NAME measure VALUE value
), bounds AS (
    SELECT measure, quantile_cont(value, 0.01) AS low, quantile_cont(value, 0.99) AS high FROM stacked GROUP BY measure
), clamped AS (
    SELECT row_id, measure, least(greatest(value, low), high) AS value FROM stacked JOIN bounds USING (measure)
)
SELECT * FROM clamped PIVOT (max(value) FOR measure IN (
    'departure_delay', 'arrival_delay', 'distance', 'scheduled_time', 'elapsed_time', 'air_time', 'taxi_out', 'taxi_in'
))
