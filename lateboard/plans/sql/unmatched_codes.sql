WITH clean AS {{clean_flights}}, unmatched AS (
    SELECT 'airline' AS code_role, airline AS code, fl_date FROM clean
    WHERE airline NOT IN (SELECT iata_code FROM airlines)
    UNION ALL
    SELECT 'origin', origin_airport, fl_date FROM clean
    WHERE origin_airport NOT IN (SELECT iata_code FROM airports)
    UNION ALL
    SELECT 'destination', destination_airport, fl_date FROM clean
    WHERE destination_airport NOT IN (SELECT iata_code FROM airports)
)
SELECT code_role, code, count(*) AS n_rows, min(fl_date) AS first_date, max(fl_date) AS last_date
FROM unmatched
WHERE code IS NOT NULL
GROUP BY code_role, code
