WITH features AS {{build_feature_table}}, flagged AS (
    SELECT 'holiday' AS factor, is_holiday AS flag, if(is_holiday = 1, 'holiday', 'normal day') AS label, *
    FROM features
    UNION ALL
    SELECT 'weekend', is_weekend, if(is_weekend = 1, 'weekend', 'weekday'), *
    FROM features
)
SELECT factor, flag, label, count(*) AS n_rows, avg(arrival_delay) AS mean_delay, avg(is_delayed) AS delay_rate
FROM flagged
GROUP BY factor, flag, label
