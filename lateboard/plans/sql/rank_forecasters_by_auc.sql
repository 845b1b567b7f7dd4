WITH ranked AS (
    SELECT
        forecaster, actual,
        rank() OVER (PARTITION BY forecaster ORDER BY delay_probability)
            + (count(*) OVER (PARTITION BY forecaster, delay_probability) - 1) / 2 AS midrank
    FROM {{forecast_calls}}
), areas AS (
    SELECT
        forecaster, count(*) AS n_rows,
        (sum(midrank * actual) - sum(actual) * (sum(actual) + 1) / 2) / nullif(sum(actual) * sum(1 - actual), 0) AS auc
    FROM ranked
    GROUP BY forecaster
), report AS {{forecast_classification_report}}
SELECT
    areas.*, d.accuracy,
    d.precision_score AS delayed_precision, d.recall_score AS delayed_recall, d.f1_score AS delayed_f1,
    w.precision_score AS weighted_precision, w.recall_score AS weighted_recall, w.f1_score AS weighted_f1,
    auc IS NOT NULL AND row_number() OVER (ORDER BY auc DESC NULLS LAST, areas.forecaster) = 1 AS is_best
FROM areas
JOIN report d ON d.forecaster = areas.forecaster AND d.report_row = 'delayed'
JOIN report w ON w.forecaster = areas.forecaster AND w.report_row = 'weighted'
