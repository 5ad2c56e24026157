SELECT airline, avg(flight_status) AS airline_cancellation_rate, count(*) AS airline_flight_count
FROM flights GROUP BY airline
