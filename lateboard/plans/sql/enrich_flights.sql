SELECT
    f.*,
    c.airline AS airline_name,
    o.airport AS origin_airport_name, o.city AS origin_city, o.state AS origin_state,
    if(isnan(o.latitude), NULL, o.latitude) AS origin_lat,
    if(isnan(o.longitude), NULL, o.longitude) AS origin_lon,
    d.airport AS dest_airport_name, d.city AS dest_city, d.state AS dest_state,
    if(isnan(d.latitude), NULL, d.latitude) AS dest_lat,
    if(isnan(d.longitude), NULL, d.longitude) AS dest_lon
FROM {{clean_flights}} f
LEFT JOIN airlines c ON c.iata_code = f.airline
LEFT JOIN airports o ON o.iata_code = f.origin_airport
LEFT JOIN airports d ON d.iata_code = f.destination_airport
