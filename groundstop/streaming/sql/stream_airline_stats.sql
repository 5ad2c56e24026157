-- uses: current_records
SELECT airline, count(*) AS airline_flight_count, sum(flight_status)::BIGINT AS cancelled,
       avg(flight_status) AS airline_cancellation_rate
FROM current_records GROUP BY airline
