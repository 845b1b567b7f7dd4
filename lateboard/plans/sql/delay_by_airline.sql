SELECT
    airline_name, avg(arrival_delay) AS mean_delay, avg(is_delayed) AS delay_rate, count(flight_number) AS n_flights,
    row_number() OVER (ORDER BY mean_delay, airline_name)::INT AS mean_rank,
    row_number() OVER (ORDER BY delay_rate DESC, airline_name)::INT AS rate_rank
FROM {{build_feature_table}}
WHERE airline_name IS NOT NULL
GROUP BY airline_name
