-- uses: raw_values AS profiled, cells
WITH labelled AS (
  SELECT column_name, text, text IS NULL AS missing, label
  FROM cells JOIN (SELECT row_no, number AS label FROM cells WHERE column_name = 'flight_status') USING (row_no)
  WHERE column_name <> 'flight_status'
), guesses AS (
  SELECT column_name, grouping(missing, text) AS depth, least(sum(label), sum(1 - label)) AS errors
  FROM labelled GROUP BY column_name, ROLLUP (missing, text)
)
SELECT column_name, count(*) FILTER (depth = 0) AS group_count,
       (sum(errors) FILTER (depth = 0))::BIGINT AS value_errors,
       (sum(errors) FILTER (depth = 1))::BIGINT AS missing_errors,
       (sum(errors) FILTER (depth = 3))::BIGINT AS baseline_errors,
       value_errors = 0 AND baseline_errors > 0 AS perfect_predictor
FROM guesses GROUP BY column_name
