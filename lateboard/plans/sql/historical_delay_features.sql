SELECT
    row_id,
    fl_date,
    if(has_route, count(*) OVER route, NULL) AS route_n_prior,
    if(has_route, avg(arrival_delay) OVER route, NULL) AS route_mean_delay,
    if(has_origin, count(*) OVER origin, NULL) AS origin_n_prior,
    if(has_origin, avg(arrival_delay) OVER origin, NULL) AS origin_mean_delay
FROM (
    SELECT *, fl_date - DATE '2000-01-01' AS day_no,
        fl_date IS NOT NULL AND origin_airport IS NOT NULL AS has_origin,
        has_origin AND destination_airport IS NOT NULL AS has_route
    FROM {{clean_flights}}
)
WINDOW
    route AS (PARTITION BY origin_airport, destination_airport ORDER BY day_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    origin AS (PARTITION BY origin_airport ORDER BY day_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
