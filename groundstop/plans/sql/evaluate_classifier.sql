-- ROC AUC is taken from the rank sum of the cancelled flights.
-- uses: usable_forecasts
WITH ranked AS (
  SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
         avg(flight_status) OVER (PARTITION BY model_name ORDER BY score DESC) AS precision_here
  FROM usable_forecasts
  WINDOW rising AS (PARTITION BY model_name ORDER BY score)
)
SELECT model_name, count(*) AS row_count,
       count(*) FILTER (flight_status = 0 AND predicted = 0) AS tn,
       count(*) FILTER (flight_status = 0 AND predicted = 1) AS fp,
       count(*) FILTER (flight_status = 1 AND predicted = 0) AS fn,
       count(*) FILTER (flight_status = 1 AND predicted = 1) AS tp,
       (tn + tp) / row_count AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision_value,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall_value,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_value,
       (avg(mid_rank) FILTER (flight_status = 1) - (tp + fn + 1) / 2) / nullif(tn + fp, 0) AS roc_auc,
       avg(precision_here) FILTER (flight_status = 1) AS average_precision
FROM ranked GROUP BY model_name
