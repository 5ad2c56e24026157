-- uses: calendar_days
SELECT flight_date, origin_airport, count(*) AS flight_count, sum(flight_status)::BIGINT AS cancelled,
       avg(flight_status) AS cancellation_rate
FROM flights JOIN calendar_days USING (flight_month, flight_day) GROUP BY ALL
