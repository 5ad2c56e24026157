-- uses: impute_full
SELECT * EXCLUDE (origin_iata_code, dest_iata_code, cancellation_reason, air_system_delay, security_delay,
                  airline_delay, late_aircraft_delay, weather_delay)
FROM impute_full
