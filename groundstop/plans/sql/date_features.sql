-- uses: calendar_days, seasons
SELECT row_id, 2020 AS flight_year, flight_date, day_of_week, season, is_weekend
FROM flights LEFT JOIN calendar_days USING (flight_month, flight_day) LEFT JOIN seasons USING (flight_month)
