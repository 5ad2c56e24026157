WITH counts AS (
  SELECT 'flights' AS table_name, * FROM (UNPIVOT (
    SELECT {'all': count(*), 'filled': count(CASE WHEN typeof(COLUMNS(*)) <> 'DOUBLE'
            OR COLUMNS(*)::VARCHAR NOT LIKE '%nan' THEN COLUMNS(*) END)} FROM flights) ON COLUMNS(*))
  UNION ALL SELECT 'airports', * FROM (UNPIVOT (
    SELECT {'all': count(*), 'filled': count(CASE WHEN typeof(COLUMNS(*)) <> 'DOUBLE'
            OR COLUMNS(*)::VARCHAR NOT LIKE '%nan' THEN COLUMNS(*) END)} FROM airports) ON COLUMNS(*))
  UNION ALL SELECT 'airlines', * FROM (UNPIVOT (
    SELECT {'all': count(*), 'filled': count(COLUMNS(*))} FROM airlines) ON COLUMNS(*))
  UNION ALL SELECT 'a_codes', * FROM (UNPIVOT (
    SELECT {'all': count(*), 'filled': count(COLUMNS(*))} FROM a_codes) ON COLUMNS(*))
  UNION ALL SELECT 'n_codes', * FROM (UNPIVOT (
    SELECT {'all': count(*), 'filled': count(COLUMNS(*))} FROM n_codes) ON COLUMNS(*))
)
SELECT counts.table_name, column_name, ordinal_position::INT AS column_no,
       CASE WHEN data_type = 'INTEGER' THEN 'int'
            WHEN data_type = 'VARCHAR' THEN 'string'
            WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp'
            ELSE lower(data_type) END AS data_type,
       value['all'] AS row_count, (count(*) OVER (PARTITION BY counts.table_name))::INT AS column_count,
       value['filled'] AS value_count
FROM counts JOIN information_schema.columns AS described
  ON described.table_name = counts.table_name AND described.column_name = counts.name
