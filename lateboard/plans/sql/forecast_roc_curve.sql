WITH steps AS (
    SELECT forecaster, delay_probability AS threshold, sum(1 - actual) AS negatives, sum(actual) AS positives
    FROM {{forecast_calls}}
    GROUP BY ALL
), corners AS (
    SELECT
        forecaster, threshold,
        (sum(negatives) OVER falling)::BIGINT AS false_positives,
        (sum(positives) OVER falling)::BIGINT AS true_positives,
        sum(negatives) OVER falling / sum(negatives) OVER whole AS fpr,
        sum(positives) OVER falling / sum(positives) OVER whole AS tpr
    FROM steps
    WINDOW whole AS (PARTITION BY forecaster), falling AS (PARTITION BY forecaster ORDER BY threshold DESC)
    QUALIFY sum(negatives) OVER whole > 0 AND sum(positives) OVER whole > 0
        AND (row_number() OVER falling = 1
            OR lead([negatives, positives]) OVER falling IS DISTINCT FROM [negatives, positives])
)
SELECT
    forecaster, row_number() OVER (PARTITION BY forecaster ORDER BY threshold DESC) AS point_no, * EXCLUDE (forecaster)
FROM corners
UNION ALL
SELECT DISTINCT forecaster, 0, NULL::DOUBLE, 0, 0, 0, 0 FROM corners
