SELECT * REPLACE (
  nullif(departure_delay::VARCHAR::DOUBLE, 'NaN') AS departure_delay,
  nullif(taxi_out::VARCHAR::DOUBLE, 'NaN') AS taxi_out,
  nullif(block_overrun::VARCHAR::DOUBLE, 'NaN') AS block_overrun)
FROM flights
