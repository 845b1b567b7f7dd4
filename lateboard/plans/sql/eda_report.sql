WITH features AS {{build_feature_table}}, items AS (
    UNPIVOT (
        SELECT
            flight_number, arrival_delay, is_delayed, 'all' AS overall, airline_name AS airline,
            day_of_week::VARCHAR AS weekday, dep_hour::VARCHAR AS hour, month::VARCHAR AS month,
            origin_airport AS airport, origin_state AS state
        FROM features
    ) ON overall, airline, weekday, hour, month, airport, state INTO NAME section VALUE item
)
SELECT
    section, item, count(*) AS n_rows, count(flight_number) AS n_flights,
    avg(arrival_delay) AS mean_delay, avg(is_delayed) AS delay_rate
FROM items
GROUP BY section, item
HAVING CASE section
    WHEN 'airport' THEN n_rows >= (SELECT least(5000, count(*) / 1000) FROM features)
    WHEN 'state' THEN n_flights >= (SELECT least(10000, count(*) / 500) FROM features)
    ELSE true
END
QUALIFY section NOT IN ('airport', 'state')
    OR row_number() OVER (PARTITION BY section ORDER BY mean_delay DESC, item) <= if(section = 'airport', 15, 20)
