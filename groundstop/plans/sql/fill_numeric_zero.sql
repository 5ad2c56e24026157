SELECT CASE WHEN NOT isnan(COLUMNS(*)::VARCHAR::DOUBLE) THEN COLUMNS(*) ELSE 0 END
FROM (SELECT row_id, flight_month, flight_day, flight_number, scheduled_time, flight_status, air_system_delay,
             security_delay, airline_delay, late_aircraft_delay, weather_delay, distance, scheduled_departure,
             departure_delay, taxi_out, block_overrun, diverted
      FROM flights)
