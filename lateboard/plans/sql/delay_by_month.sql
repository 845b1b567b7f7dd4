SELECT month, count(*) AS n_rows, avg(arrival_delay) AS mean_delay, avg(is_delayed) AS delay_rate
FROM {{build_feature_table}}
WHERE month IS NOT NULL
GROUP BY month
