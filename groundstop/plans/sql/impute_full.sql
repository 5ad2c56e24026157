-- uses: clean_flights, learned_fills
SELECT * EXCLUDE (airline_name) REPLACE (
  coalesce(tail_number, 'UNKNOWN') AS tail_number,
  coalesce(scheduled_time, (SELECT scheduled_time FROM learned_fills)) AS scheduled_time,
  coalesce(cancellation_reason, 'N') AS cancellation_reason,
  coalesce(air_system_delay, 0) AS air_system_delay,
  coalesce(security_delay, 0) AS security_delay,
  coalesce(airline_delay, 0) AS airline_delay,
  coalesce(late_aircraft_delay, 0) AS late_aircraft_delay,
  coalesce(weather_delay, 0) AS weather_delay,
  coalesce(origin_airport_normalized, 'UNKNOWN') AS origin_airport_normalized,
  coalesce(destination_airport_normalized, 'UNKNOWN') AS destination_airport_normalized,
  coalesce(origin_iata_code, 'UNKNOWN') AS origin_iata_code,
  coalesce(origin_city, 'UNKNOWN') AS origin_city,
  coalesce(origin_state, 'UNKNOWN') AS origin_state,
  coalesce(origin_lat, (SELECT origin_lat FROM learned_fills)) AS origin_lat,
  coalesce(origin_lon, (SELECT origin_lon FROM learned_fills)) AS origin_lon,
  coalesce(dest_iata_code, 'UNKNOWN') AS dest_iata_code,
  coalesce(destination_city, 'UNKNOWN') AS destination_city,
  coalesce(destination_state, 'UNKNOWN') AS destination_state,
  coalesce(dest_lat, (SELECT dest_lat FROM learned_fills)) AS dest_lat,
  coalesce(dest_lon, (SELECT dest_lon FROM learned_fills)) AS dest_lon)
FROM clean_flights
