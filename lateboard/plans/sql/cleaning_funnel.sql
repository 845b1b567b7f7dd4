WITH sorted AS (
    SELECT CASE
        WHEN cancelled IS DISTINCT FROM 0 THEN 1
        WHEN diverted IS DISTINCT FROM 0 THEN 2
        WHEN coalesce(isnan(departure_delay) OR isnan(arrival_delay), true) THEN 3
        WHEN year NOT BETWEEN 1 AND 9999 OR try(make_date(year, month, day)) IS NULL THEN 4
        ELSE 5
    END AS rule
    FROM flights
)
SELECT ordinal, outcome, count(rule) AS n_rows, count(rule) / nullif((SELECT count(*) FROM flights), 0) AS share
FROM (VALUES (1, 'cancelled'), (2, 'diverted'), (3, 'missing_delay'), (4, 'kept_without_date'), (5, 'kept'))
    AS outcomes (ordinal, outcome)
LEFT JOIN sorted ON rule = ordinal
GROUP BY ordinal, outcome
