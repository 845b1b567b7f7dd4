WITH cells AS (
    SELECT day_of_week, coalesce(weekday_name, day_of_week::VARCHAR) AS weekday_name, dep_hour, arrival_delay
    FROM {{build_feature_table}} JOIN {{delay_by_weekday}} USING (day_of_week)
    WHERE dep_hour BETWEEN 0 AND 24
)
SELECT * FROM cells PIVOT (avg(arrival_delay) FOR dep_hour IN (
    0 AS h00, 1 AS h01, 2 AS h02, 3 AS h03, 4 AS h04, 5 AS h05, 6 AS h06, 7 AS h07, 8 AS h08,
    9 AS h09, 10 AS h10, 11 AS h11, 12 AS h12, 13 AS h13, 14 AS h14, 15 AS h15, 16 AS h16, 17 AS h17,
    18 AS h18, 19 AS h19, 20 AS h20, 21 AS h21, 22 AS h22, 23 AS h23, 24 AS h24
))
