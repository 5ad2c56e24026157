-- uses: airport_directory
SELECT planned_flights.*,
       o.airport_name AS origin_airport_normalized, o.state_code AS origin_state,
       o.latitude AS origin_lat, o.longitude AS origin_lon,
       d.airport_name AS destination_airport_normalized, d.state_code AS destination_state,
       d.latitude AS dest_lat, d.longitude AS dest_lon
FROM planned_flights
LEFT JOIN airport_directory AS o ON o.code = origin_airport
LEFT JOIN airport_directory AS d ON d.code = destination_airport
