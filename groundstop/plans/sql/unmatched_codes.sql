-- uses: airport_directory
WITH ends AS (
  SELECT *
  FROM (SELECT 'origin_airport' AS column_name, origin_airport AS code FROM flights
        UNION ALL SELECT 'destination_airport', destination_airport FROM flights)
  LEFT JOIN airport_directory USING (code)
), problems AS (
  SELECT 'airline' AS column_name, airline AS code, 'no_carrier' AS problem
  FROM flights WHERE airline NOT IN (SELECT iata_code FROM airlines)
  UNION ALL SELECT column_name, code, 'no_name' FROM ends WHERE airport_name IS NULL
  UNION ALL SELECT column_name, code, 'no_geography' FROM ends WHERE iata_code IS NULL
  UNION ALL SELECT column_name, code, 'no_coordinates' FROM ends
  WHERE iata_code IS NOT NULL AND (latitude IS NULL OR longitude IS NULL)
)
SELECT column_name, code, problem, count(*) AS flight_count FROM problems GROUP BY ALL
