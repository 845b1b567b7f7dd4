SELECT forecaster, delay_probability, (arrival_delay >= 15)::INT AS actual, (delay_probability > 0.5)::INT AS predicted
FROM delay_forecasts JOIN {{clean_flights}} USING (row_id)
WHERE forecaster IS NOT NULL AND NOT isnan(delay_probability)
