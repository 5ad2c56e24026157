-- The table "records" with NaN as null.
SELECT * REPLACE (
  nullif(scheduled_time::VARCHAR::DOUBLE, 'NaN') AS scheduled_time,
  nullif(air_system_delay::VARCHAR::DOUBLE, 'NaN') AS air_system_delay,
  nullif(security_delay::VARCHAR::DOUBLE, 'NaN') AS security_delay,
  nullif(airline_delay::VARCHAR::DOUBLE, 'NaN') AS airline_delay,
  nullif(late_aircraft_delay::VARCHAR::DOUBLE, 'NaN') AS late_aircraft_delay,
  nullif(weather_delay::VARCHAR::DOUBLE, 'NaN') AS weather_delay)
FROM records
