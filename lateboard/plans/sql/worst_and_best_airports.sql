WITH features AS {{build_feature_table}}, origins AS (
    SELECT
        origin_airport,
        avg(arrival_delay) AS mean_delay, avg(is_delayed) AS delay_rate, count(flight_number) AS n_flights
    FROM features
    WHERE origin_airport IS NOT NULL
    GROUP BY origin_airport
    HAVING n_flights >= (SELECT least(5000, count(*) / 1000) FROM features)
)
SELECT 'worst' AS side, row_number() OVER (ORDER BY mean_delay DESC, origin_airport)::INT AS place, *
FROM origins QUALIFY place <= 15
UNION ALL
SELECT 'best' AS side, row_number() OVER (ORDER BY mean_delay, origin_airport)::INT AS place, *
FROM origins QUALIFY place <= 15
