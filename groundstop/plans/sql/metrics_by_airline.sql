-- uses: usable_forecasts
WITH ranked AS (
  SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
         avg(flight_status) OVER (PARTITION BY model_name, airline ORDER BY score DESC) AS precision_here
  FROM usable_forecasts WHERE airline IS NOT NULL
  WINDOW rising AS (PARTITION BY model_name, airline ORDER BY score)
)
SELECT model_name, airline, count(*) AS row_count, avg(flight_status) AS cancellation_rate, avg(score) AS mean_score,
       (avg(mid_rank) FILTER (flight_status = 1) - (sum(flight_status) + 1) / 2)
         / nullif(sum(1 - flight_status), 0) AS roc_auc,
       avg(precision_here) FILTER (flight_status = 1) AS average_precision
FROM ranked GROUP BY model_name, airline
