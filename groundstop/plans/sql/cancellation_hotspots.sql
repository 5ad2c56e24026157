SELECT origin_airport, (row_number() OVER (ORDER BY count(*) DESC, origin_airport))::INT AS sort_rank,
       count(*) AS cancelled
FROM flights WHERE flight_status = 1 GROUP BY origin_airport
QUALIFY sort_rank <= 10
