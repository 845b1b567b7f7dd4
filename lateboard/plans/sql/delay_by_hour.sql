SELECT dep_hour, count(*) AS n_rows, avg(arrival_delay) AS mean_delay
FROM {{build_feature_table}}
WHERE dep_hour IS NOT NULL
GROUP BY dep_hour
