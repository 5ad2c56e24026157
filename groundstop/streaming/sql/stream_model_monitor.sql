-- uses: usable_forecasts
SELECT model_name, date_trunc('month', scored_at)::DATE AS month_start,
       count(*) FILTER (flight_status = 0 AND predicted = 0) AS tn,
       count(*) FILTER (flight_status = 0 AND predicted = 1) AS fp,
       count(*) FILTER (flight_status = 1 AND predicted = 0) AS fn,
       count(*) FILTER (flight_status = 1 AND predicted = 1) AS tp,
       avg(score) AS mean_score, avg(flight_status) AS cancellation_rate
FROM usable_forecasts WHERE scored_at IS NOT NULL GROUP BY ALL
