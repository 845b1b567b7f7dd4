WITH records AS (
    SELECT 'past' AS dataset, row_id AS record_id, month, day_of_week, dep_hour, distance, scheduled_time
    FROM {{build_feature_table}}
    UNION ALL
    SELECT
        'planned', plan_id, month, day_of_week, floor(scheduled_departure / 100), distance,
        if(isnan(scheduled_time), NULL, scheduled_time)
    FROM planned_flights
), stacked AS (
    SELECT * FROM records
    UNPIVOT INCLUDE NULLS (value FOR measure IN (month, day_of_week, dep_hour, distance, scheduled_time))
), scales AS (
    SELECT measure, avg(value) AS mean, coalesce(nullif(stddev_pop(value), 0), 1) AS scale
    FROM stacked
    WHERE dataset = 'past'
    GROUP BY measure
), scores AS (
    SELECT dataset, record_id, 'z_' || measure AS name, (value - mean) / scale AS z
    FROM stacked LEFT JOIN scales USING (measure)
)
SELECT * FROM scores
PIVOT (max(z) FOR name IN ('z_month', 'z_day_of_week', 'z_dep_hour', 'z_distance', 'z_scheduled_time'))
