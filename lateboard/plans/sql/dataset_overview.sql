SELECT
    count(*) AS n_rows, min(fl_date) AS first_date, max(fl_date) AS last_date,
    count(DISTINCT airline) AS n_airlines,
    count(DISTINCT origin_airport) AS n_origins,
    count(DISTINCT destination_airport) AS n_destinations
FROM {{clean_flights}}
