-- The unquoted fields of each non-empty line, or null if its quoting is broken.
SELECT line_id, file_name, line_no,
       CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN
         [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
          FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
       END AS fields,
       [CASE WHEN field NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL') THEN field END FOR field IN fields] AS texts,
       [CASE WHEN regexp_full_match(text, '[+-]?[0-9]+') THEN try_cast(text AS BIGINT) END
        FOR text IN texts] AS wholes,
       [CASE WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END
        FOR text IN texts] AS decimals
FROM flight_csv_lines
WHERE line_text <> ''
