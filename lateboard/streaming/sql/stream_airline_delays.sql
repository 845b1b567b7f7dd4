SELECT
    airline_name, month, count(flight_number) AS n_flights,
    avg(arrival_delay) AS mean_delay, avg(is_delayed) AS delay_rate,
    row_number() OVER (PARTITION BY month ORDER BY mean_delay, airline_name)::INT AS mean_rank
FROM {{build_feature_table}}
WHERE airline_name IS NOT NULL AND month IS NOT NULL
GROUP BY airline_name, month
