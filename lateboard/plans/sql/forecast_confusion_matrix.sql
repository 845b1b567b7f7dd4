WITH calls AS {{forecast_calls}}, cells AS (
    SELECT forecaster, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted
    FROM (SELECT DISTINCT forecaster FROM calls)
)
SELECT forecaster, actual, predicted, count(delay_probability) AS n_rows
FROM cells LEFT JOIN calls USING (forecaster, actual, predicted)
GROUP BY ALL
