-- uses: unify_airport_codes, airport_directory
WITH candidates AS (
  SELECT own.iata_code AS code, count(DISTINCT airports.iata_code) AS found, min(airports.iata_code) AS airport
  FROM unify_airport_codes AS own
  JOIN unify_airport_codes AS other ON other.airport_name = own.airport_name AND own.airport_name <> ''
  JOIN airports ON airports.iata_code = other.iata_code
  WHERE own.iata_code NOT IN (SELECT iata_code FROM airports)
  GROUP BY own.iata_code
), links AS (
  SELECT iata_code AS code, 'direct' AS kind, iata_code AS airport FROM airports
  UNION ALL SELECT code, if(found = 1, 'by_name', 'ambiguous'), if(found = 1, airport, NULL) FROM candidates
), places AS (
  SELECT links.code, kind, iata_code, city, state_code, latitude, longitude
  FROM links LEFT JOIN airport_directory ON airport_directory.code = links.airport
)
SELECT row_id,
       coalesce(o.kind, 'unknown') AS origin_match, o.iata_code AS origin_iata_code, o.city AS origin_city,
       o.state_code AS origin_state, o.latitude AS origin_lat, o.longitude AS origin_lon,
       coalesce(d.kind, 'unknown') AS dest_match, d.iata_code AS dest_iata_code, d.city AS destination_city,
       d.state_code AS destination_state, d.latitude AS dest_lat, d.longitude AS dest_lon
FROM flights
LEFT JOIN places AS o ON o.code = origin_airport
LEFT JOIN places AS d ON d.code = destination_airport
