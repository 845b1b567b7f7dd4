WITH classes AS (
    SELECT
        forecaster,
        if(own = 1, 'delayed', 'on_time') AS report_row,
        coalesce(avg((actual = own)::INT) FILTER (predicted = own), 0) AS precision_score,
        coalesce(avg((predicted = own)::INT) FILTER (actual = own), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
        count(*) FILTER (actual = own) AS support,
        avg((actual = predicted)::INT) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS own FROM {{forecast_calls}})
    GROUP BY forecaster, own
)
SELECT * FROM classes
UNION ALL
SELECT forecaster, 'macro', avg(COLUMNS('_score$')), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY forecaster
UNION ALL
SELECT forecaster, 'weighted', sum(COLUMNS('_score$') * support) / sum(support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY forecaster
