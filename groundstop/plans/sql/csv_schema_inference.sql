-- uses: delivered_fields
WITH headers AS (
  SELECT file_name, len(fields) AS width, generate_subscripts(fields, 1) AS field_no, unnest(fields) AS column_name
  FROM delivered_fields
  WHERE line_id IN (SELECT min(line_id) FROM flight_csv_lines WHERE line_no = 1 GROUP BY file_name)
), entries AS (
  SELECT file_name, len(fields) AS width, generate_subscripts(fields, 1) AS field_no, line_id,
         unnest(texts) AS text, unnest(wholes) AS whole, unnest(decimals) AS fraction
  FROM delivered_fields WHERE line_no <> 1
), typed AS (
  SELECT file_name, field_no::INT AS field_no, column_name,
         CASE WHEN count(text) > 0 AND count(whole) = count(line_id) THEN 'bigint'
              WHEN count(fraction) = count(text) THEN 'double'
              ELSE 'string' END AS inferred_type,
         count(text) AS value_count, count(line_id) - count(text) AS missing_count
  FROM headers LEFT JOIN entries USING (file_name, width, field_no)
  GROUP BY file_name, field_no, column_name
)
SELECT *, count(DISTINCT inferred_type) OVER (PARTITION BY column_name) > 1 AS files_disagree FROM typed
