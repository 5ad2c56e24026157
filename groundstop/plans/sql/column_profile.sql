-- uses: cells, ranked_values
WITH figures AS (
  SELECT column_name, kind, count(text) AS value_count, count(*) - count(text) AS missing_count,
         100 * missing_count / count(*) AS missing_pct, count(DISTINCT text) AS unique_count,
         favg(number) AS mean_value, stddev_samp(number) AS std_value, min(number) AS min_value,
         quantile_cont(number, 0.25) AS p25, quantile_cont(number, 0.5) AS p50,
         quantile_cont(number, 0.75) AS p75, max(number) AS max_value,
         bool_and(number IN (0, 1)) AS is_binary
  FROM cells GROUP BY column_name, kind
), modes AS (
  SELECT column_name, number AS mode_number, CASE WHEN kind = 'text' THEN text END AS mode_text,
         frequency AS mode_count
  FROM ranked_values WHERE sort_rank = 1
)
SELECT *, CASE
  WHEN missing_count = 0 THEN 'no missing values'
  WHEN value_count = 0 THEN 'drop_column (all null)'
  WHEN kind = 'text' AND unique_count <= 10 THEN 'most_frequent (categorical)'
  WHEN kind = 'text' THEN 'constant '''' (free-text)'
  WHEN kind = 'other' THEN 'check_dtype (non-numeric)'
  WHEN is_binary THEN 'constant 0 (binary)'
  WHEN min_value >= 0 AND max_value <= 100 THEN 'median (percentage-like)'
  WHEN min_value >= 0 THEN 'median (large counts)'
  WHEN max_value - min_value > 10 * std_value THEN 'median (robust to outliers)'
  ELSE 'mean (normal distribution)' END AS strategy
FROM figures LEFT JOIN modes USING (column_name)
