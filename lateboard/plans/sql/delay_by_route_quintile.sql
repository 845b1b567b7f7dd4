WITH routed AS (
    SELECT *, quantile_cont(route_popularity, [0.2, 0.4, 0.6, 0.8, 1]) OVER () AS edges
    FROM {{build_feature_table}}
    WHERE route_popularity IS NOT NULL
), placed AS (
    SELECT *, (1 + len([edge FOR edge IN edges IF round(edge, 6) < route_popularity]))::INT AS quintile FROM routed
)
SELECT
    quintile, ['very low', 'low', 'medium', 'high', 'very high'][quintile] AS band, edges[quintile] AS upper_edge,
    count(*) AS n_rows, avg(arrival_delay) AS mean_delay, avg(is_delayed) AS delay_rate
FROM placed
GROUP BY ALL
