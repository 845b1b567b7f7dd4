SELECT * FROM {{measure_values}}
WHERE column_name IN (
    'departure_delay', 'arrival_delay', 'taxi_out', 'taxi_in',
    'air_system_delay', 'airline_delay', 'late_aircraft_delay', 'weather_delay'
)
