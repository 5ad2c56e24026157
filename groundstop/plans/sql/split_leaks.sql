-- The leakage checks of each experiment on the table "audited".
-- uses: split_members, date_features
WITH tagged AS (
  SELECT row_id, flight_status,
         {'number': CASE WHEN typeof(COLUMNS(* EXCLUDE (row_id, flight_status))) IN ('INTEGER', 'BIGINT', 'DOUBLE')
                    THEN nullif(try_cast(COLUMNS(* EXCLUDE (row_id, flight_status))::VARCHAR AS DOUBLE), 'NaN') END}
  FROM audited
), suspects AS (
  SELECT experiment, column_name
  FROM split_members
  JOIN (UNPIVOT tagged ON COLUMNS(* EXCLUDE (row_id, flight_status)) INTO NAME column_name VALUE cell) USING (row_id)
  WHERE split_name = 'train'
  GROUP BY experiment, column_name
  HAVING count(DISTINCT cell.number) = 1 AND first(cell.number = flight_status ORDER BY row_id)
)
SELECT experiment, count(row_id) - count(DISTINCT row_id) AS overlap_count,
       max(flight_date) FILTER (split_name = 'train') AS last_train_date,
       min(flight_date) FILTER (split_name = 'test') AS first_test_date,
       coalesce(last_train_date > first_test_date, false) AS temporal_leak,
       coalesce(any_value(names), []) AS suspect_columns
FROM (SELECT DISTINCT experiment FROM split_lists)
LEFT JOIN (split_members JOIN date_features USING (row_id)) USING (experiment)
LEFT JOIN (SELECT experiment, list(column_name ORDER BY column_name) AS names FROM suspects GROUP BY ALL)
  USING (experiment)
GROUP BY experiment
