SELECT
    * EXCLUDE (cancellation_reason) REPLACE (
        if(isnan(scheduled_time), NULL, scheduled_time) AS scheduled_time,
        if(isnan(elapsed_time), NULL, elapsed_time) AS elapsed_time,
        if(isnan(air_time), NULL, air_time) AS air_time,
        if(isnan(taxi_out), NULL, taxi_out) AS taxi_out,
        if(isnan(taxi_in), NULL, taxi_in) AS taxi_in,
        coalesce(if(isnan(air_system_delay), NULL, air_system_delay), 0) AS air_system_delay,
        coalesce(if(isnan(security_delay), NULL, security_delay), 0) AS security_delay,
        coalesce(if(isnan(airline_delay), NULL, airline_delay), 0) AS airline_delay,
        coalesce(if(isnan(late_aircraft_delay), NULL, late_aircraft_delay), 0) AS late_aircraft_delay,
        coalesce(if(isnan(weather_delay), NULL, weather_delay), 0) AS weather_delay
    ),
    CASE WHEN year BETWEEN 1 AND 9999 THEN try(make_date(year, month, day)) END AS fl_date
FROM flights
WHERE cancelled = 0 AND diverted = 0 AND NOT isnan(departure_delay) AND NOT isnan(arrival_delay)
