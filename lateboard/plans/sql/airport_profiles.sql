WITH clean AS {{clean_flights}}
SELECT
    origin_airport,
    count(flight_number) AS n_flights,
    avg(departure_delay) AS mean_departure_delay,
    avg(arrival_delay) AS mean_arrival_delay,
    median(arrival_delay) AS median_arrival_delay,
    stddev_samp(arrival_delay) AS std_arrival_delay,
    avg((arrival_delay >= 15)::INT) AS delay_rate,
    avg(distance) AS mean_distance,
    avg(taxi_out) AS mean_taxi_out,
    avg(taxi_in) AS mean_taxi_in,
    count(DISTINCT airline) AS n_airlines,
    count(DISTINCT destination_airport) AS n_destinations
FROM clean
WHERE origin_airport IS NOT NULL
GROUP BY origin_airport
HAVING n_flights >= (SELECT least(1000, count(*) / 5000) FROM clean)
