WITH encoded AS (
    SELECT
        row_id, month, day_of_week, dep_hour, distance, scheduled_time, is_weekend, is_holiday, near_holiday,
        flights_same_hour_origin, route_popularity,
        (dense_rank() OVER (ORDER BY coalesce(airline, 'nan')) - 1)::INT AS airline_enc,
        (dense_rank() OVER (ORDER BY coalesce(origin_airport, 'nan')) - 1)::INT AS origin_enc,
        (dense_rank() OVER (ORDER BY coalesce(destination_airport, 'nan')) - 1)::INT AS dest_enc,
        list_position(['overnight', 'morning', 'evening', 'afternoon'], day_period) - 1 AS day_period_enc,
        list_position(['winter', 'autumn', 'spring', 'summer'], season) - 1 AS season_enc,
        is_delayed, arrival_delay
    FROM {{build_feature_table}}
)
SELECT * FROM encoded WHERE COLUMNS(*) IS NOT NULL
