SELECT month(day)::INT AS flight_month, dayofmonth(day)::INT AS flight_day, day::DATE AS flight_date,
       (isodow(day) - 1)::INT AS day_of_week, (isodow(day) >= 6)::INT AS is_weekend
FROM generate_series(DATE '2020-01-01', DATE '2020-12-31', INTERVAL 1 DAY) AS days(day)
