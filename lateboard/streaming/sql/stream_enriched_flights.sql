SELECT
    row_id, fl_date, airline, airline_name, origin_airport, origin_state, destination_airport, dest_state,
    departure_delay, arrival_delay, day_period, dep_hour, season, is_weekend, is_holiday, near_holiday, is_delayed
FROM {{build_feature_table}}
