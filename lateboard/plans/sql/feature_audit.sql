WITH categories AS (
    SELECT airline, origin_airport, destination_airport, day_period, season, true AS is_flight
    FROM {{build_feature_table}}
    UNION ALL BY NAME
    SELECT false AS is_flight
)
SELECT
    feature, 'categorical' AS kind, count(DISTINCT value) AS n_distinct,
    NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, count(*) FILTER (is_flight AND value IS NULL) AS n_null
FROM categories UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (is_flight))))
GROUP BY feature
UNION ALL
SELECT column_name, 'numeric', NULL, min(value), max(value), count(*) FILTER (is_flight AND value IS NULL)
FROM {{measure_values}}
WHERE column_name IN (
    'month', 'day_of_week', 'dep_hour', 'distance', 'scheduled_time',
    'is_weekend', 'is_holiday', 'near_holiday', 'flights_same_hour_origin', 'route_popularity'
)
GROUP BY column_name
