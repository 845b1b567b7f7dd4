SELECT * FROM {{measure_values}}
WHERE column_name IN (
    'departure_delay', 'arrival_delay', 'distance', 'scheduled_time', 'elapsed_time', 'air_time', 'taxi_out', 'taxi_in'
)
