WITH features AS {{build_feature_table}}
SELECT
    origin_airport, any_value(origin_lat) AS latitude, any_value(origin_lon) AS longitude,
    avg(arrival_delay) AS mean_delay, avg(is_delayed) AS delay_rate, count(flight_number) AS n_flights,
    count(*) OVER () AS n_airports, avg(mean_delay) OVER () AS mean_of_airport_means
FROM features
WHERE origin_airport IS NOT NULL
GROUP BY origin_airport
HAVING n_flights >= (SELECT least(1000, count(*) / 5000) FROM features)
