-- The kept columns of the raw flights.
SELECT row_id, flight_month, flight_day, airline, flight_number, tail_number, origin_airport,
       destination_airport, scheduled_time, flight_status, cancellation_reason, air_system_delay,
       security_delay, airline_delay, late_aircraft_delay, weather_delay, distance
FROM flights
