SELECT flight_month, monthname(make_date(2020, flight_month, 1)) AS month_name, count(*) AS flight_count,
       avg(flight_status) AS cancellation_rate,
       (row_number() OVER (ORDER BY cancellation_rate, month_name))::INT AS sort_rank
FROM flights WHERE flight_month BETWEEN 1 AND 12 GROUP BY flight_month
