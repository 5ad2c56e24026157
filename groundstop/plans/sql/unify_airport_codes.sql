WITH mentions AS (
  SELECT iata_code, airport, 1 AS source_no, 0 AS line_no, 'airports' AS source FROM airports
  UNION ALL SELECT iata_code, airport, 2, line_no, 'a_codes' FROM a_codes
  UNION ALL SELECT iata_code, airport, 3, line_no, 'n_codes' FROM n_codes
), firsts AS (
  SELECT *, lower(regexp_replace(airport, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS airport_name
  FROM mentions
  WHERE iata_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY iata_code, airport_name ORDER BY source_no, line_no) = 1
)
SELECT iata_code,
       (row_number() OVER (PARTITION BY iata_code ORDER BY source_no, line_no))::INT AS name_no,
       airport_name,
       source AS first_source,
       name_no = count(*) OVER (PARTITION BY iata_code) AS chosen
FROM firsts
