WITH holidays AS (
    SELECT unnest([
        '2015-01-01', '2015-01-19', '2015-02-16', '2015-05-25', '2015-07-03',
        '2015-07-04', '2015-09-07', '2015-11-11', '2015-11-26', '2015-12-25'
    ])::DATE AS holiday
), timed AS (
    SELECT *, floor(scheduled_departure / 100)::INT AS dep_hour FROM {{enrich_flights}}
)
SELECT
    * EXCLUDE (dep_hour),
    CASE
        WHEN dep_hour BETWEEN 5 AND 11 THEN 'morning'
        WHEN dep_hour BETWEEN 12 AND 16 THEN 'afternoon'
        WHEN dep_hour BETWEEN 17 AND 20 THEN 'evening'
        ELSE 'overnight'
    END AS day_period,
    dep_hour,
    CASE
        WHEN month IN (12, 1, 2) THEN 'winter'
        WHEN month IN (3, 4, 5) THEN 'spring'
        WHEN month IN (6, 7, 8) THEN 'summer'
        WHEN month IN (9, 10, 11) THEN 'autumn'
    END AS season,
    coalesce(day_of_week >= 6, false)::INT AS is_weekend,
    EXISTS (SELECT 1 FROM holidays WHERE holiday = fl_date)::INT AS is_holiday,
    EXISTS (SELECT 1 FROM holidays WHERE abs(holiday - fl_date) <= 1)::INT AS near_holiday,
    CASE WHEN origin_airport IS NOT NULL AND fl_date IS NOT NULL AND dep_hour IS NOT NULL
        THEN count(flight_number) OVER (PARTITION BY origin_airport, fl_date, dep_hour)
    END AS flights_same_hour_origin,
    CASE WHEN origin_airport IS NOT NULL AND destination_airport IS NOT NULL
        THEN count(flight_number) OVER (PARTITION BY origin_airport, destination_airport)
    END AS route_popularity,
    (arrival_delay >= 15)::INT AS is_delayed
FROM timed
