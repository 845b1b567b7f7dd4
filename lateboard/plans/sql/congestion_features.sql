SELECT row_id, origin_airport, destination_airport, fl_date, dep_hour, flights_same_hour_origin, route_popularity
FROM {{build_feature_table}}
