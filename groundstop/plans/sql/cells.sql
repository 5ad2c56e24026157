-- One row per row and column of the table "profiled". Null and NaN give a null text.
WITH tagged AS (
  SELECT row_number() OVER () AS row_no, {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM profiled
)
SELECT row_no, column_name,
       CASE WHEN cell.type IN ('INTEGER', 'BIGINT', 'DOUBLE') THEN 'numeric'
            WHEN cell.type = 'VARCHAR' THEN 'text'
            ELSE 'other' END AS kind,
       CASE WHEN kind = 'numeric' THEN nullif(try_cast(cell.text AS DOUBLE), 'NaN') END AS number,
       CASE WHEN kind <> 'numeric' THEN cell.text WHEN number = 0 THEN '0' WHEN number <> 0 THEN cell.text END AS text
FROM (UNPIVOT tagged ON COLUMNS(* EXCLUDE (row_no)) INTO NAME column_name VALUE cell)
