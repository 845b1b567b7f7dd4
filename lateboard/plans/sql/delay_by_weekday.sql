SELECT
    day_of_week,
    CASE WHEN day_of_week > 0 THEN ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][day_of_week] END AS weekday_name,
    count(*) AS n_rows,
    avg(arrival_delay) AS mean_delay
FROM {{clean_flights}}
WHERE day_of_week IS NOT NULL
GROUP BY day_of_week
