SELECT forecast_id, row_id, forecaster, arrival_delay, predicted_minutes, arrival_delay - predicted_minutes AS residual
FROM delay_forecasts JOIN {{clean_flights}} USING (row_id)
WHERE arrival_delay > 0 AND forecaster IS NOT NULL AND NOT isnan(predicted_minutes)
