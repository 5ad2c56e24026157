-- uses: flight_records AS records, records_without_nan
WITH gaps AS (
  SELECT row_id, COLUMNS(* EXCLUDE (row_id)) IS NULL FROM records_without_nan
)
SELECT reported_at::DATE AS report_date, column_name, count(*) AS row_count,
       count(*) FILTER (missing) AS missing_count, 100 * missing_count / row_count AS missing_pct
FROM (UNPIVOT gaps ON COLUMNS(* EXCLUDE (row_id)) INTO NAME column_name VALUE missing) JOIN flights USING (row_id)
WHERE reported_at IS NOT NULL
GROUP BY report_date, column_name
