-- The table "records", cleaned.
-- uses: records_without_nan, airport_directory
SELECT f.*, airlines.airline AS airline_name,
       f.origin_airport AS origin_airport_code, f.destination_airport AS destination_airport_code,
       o.airport_name AS origin_airport_normalized, d.airport_name AS destination_airport_normalized,
       o.iata_code AS origin_iata_code, o.city AS origin_city, o.state_code AS origin_state,
       o.latitude AS origin_lat, o.longitude AS origin_lon,
       d.iata_code AS dest_iata_code, d.city AS destination_city, d.state_code AS destination_state,
       d.latitude AS dest_lat, d.longitude AS dest_lon
FROM records_without_nan AS f
LEFT JOIN airlines ON airlines.iata_code = f.airline
LEFT JOIN airport_directory AS o ON o.code = f.origin_airport
LEFT JOIN airport_directory AS d ON d.code = f.destination_airport
