-- One row per flight and numeric column. A row of nulls keeps every column present without flights.
WITH numbers AS (
    SELECT COLUMNS(* EXCLUDE (
        row_id, airline, origin_airport, destination_airport, fl_date, airline_name, origin_airport_name,
        origin_city, origin_state, dest_airport_name, dest_city, dest_state, day_period, season
    ))::DOUBLE, true AS is_flight
    FROM {{build_feature_table}}
    UNION ALL BY NAME
    SELECT false AS is_flight
)
SELECT * FROM numbers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_flight))))
