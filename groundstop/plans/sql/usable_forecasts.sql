SELECT *, (score >= 0.5)::INT AS predicted FROM forecast_log
WHERE model_name IS NOT NULL AND score::VARCHAR::DOUBLE BETWEEN 0 AND 1 AND flight_status IN (0, 1)
