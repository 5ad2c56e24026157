-- uses: located_plans, learned_fills
SELECT * REPLACE (
  coalesce(nullif(scheduled_time::VARCHAR::DOUBLE, 'NaN'), (SELECT scheduled_time FROM learned_fills)) AS scheduled_time,
  coalesce(origin_airport_normalized, 'UNKNOWN') AS origin_airport_normalized,
  coalesce(origin_state, 'UNKNOWN') AS origin_state,
  coalesce(origin_lat, (SELECT origin_lat FROM learned_fills)) AS origin_lat,
  coalesce(origin_lon, (SELECT origin_lon FROM learned_fills)) AS origin_lon,
  coalesce(destination_airport_normalized, 'UNKNOWN') AS destination_airport_normalized,
  coalesce(destination_state, 'UNKNOWN') AS destination_state,
  coalesce(dest_lat, (SELECT dest_lat FROM learned_fills)) AS dest_lat,
  coalesce(dest_lon, (SELECT dest_lon FROM learned_fills)) AS dest_lon)
FROM located_plans
