-- uses: cleaned_values AS profiled, cells, learned_fills
WITH gaps AS (
  SELECT column_name, count(*) - count(text) AS missing_count,
         unnest(['impute_full', 'impute_pre_departure']) AS policy
  FROM cells GROUP BY column_name
), treated AS (
  SELECT *, CASE
    WHEN column_name = 'airline_name' THEN 'dropped'
    WHEN policy = 'impute_pre_departure' AND regexp_matches(column_name, '_(delay|reason|iata_code)$') THEN 'dropped'
    WHEN regexp_matches(column_name, '_delay$') THEN 'filled_0'
    WHEN column_name = 'cancellation_reason' THEN 'filled_N'
    WHEN regexp_matches(column_name, '_(lat|lon)$') THEN 'geo_imputed'
    WHEN regexp_matches(column_name, '^tail_number$|_(iata_code|city|state|normalized)$') THEN 'text_imputed'
    WHEN column_name = 'scheduled_time' THEN 'single_impute'
    ELSE 'complete_columns' END AS treatment
  FROM gaps
)
SELECT policy, column_name, treatment, missing_count,
       CASE WHEN treatment = 'filled_0' THEN 0 ELSE learned END AS fill_number,
       CASE treatment WHEN 'filled_N' THEN 'N' WHEN 'text_imputed' THEN 'UNKNOWN' END AS fill_text
FROM treated
LEFT JOIN (UNPIVOT learned_fills ON COLUMNS(*) INTO NAME column_name VALUE learned) USING (column_name)
