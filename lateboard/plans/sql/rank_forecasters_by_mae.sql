SELECT
    forecaster, count(*) AS n_rows, avg(abs(residual)) AS mae, sqrt(avg(residual * residual)) AS rmse,
    1 - avg(residual * residual) / nullif(var_pop(arrival_delay), 0) AS r2,
    row_number() OVER (ORDER BY mae, forecaster) = 1 AS is_best
FROM {{forecast_residuals}}
GROUP BY forecaster
