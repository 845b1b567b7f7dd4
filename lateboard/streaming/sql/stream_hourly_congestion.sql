SELECT
    origin_airport, fl_date, dep_hour,
    count(flight_number) AS n_flights, avg(arrival_delay) AS mean_delay, avg(is_delayed) AS delay_rate
FROM {{build_feature_table}}
WHERE origin_airport IS NOT NULL AND fl_date IS NOT NULL AND dep_hour IS NOT NULL
GROUP BY ALL
