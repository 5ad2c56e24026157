SELECT air_system_delay, security_delay, airline_delay, late_aircraft_delay, weather_delay FROM flights
