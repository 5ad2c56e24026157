WITH origins AS (
  SELECT origin_airport, avg(flight_status) AS rate, count(*) AS n FROM flights GROUP BY ALL
), routes AS (
  SELECT origin_airport, destination_airport, avg(flight_status) AS rate, count(*) AS n FROM flights GROUP BY ALL
), tails AS (
  SELECT tail_number, avg(flight_status) AS rate, count(*) AS n FROM flights WHERE tail_number IS NOT NULL GROUP BY ALL
)
SELECT plan_id,
       coalesce(origins.rate, (SELECT avg(rate) FROM origins)) AS origin_rate, coalesce(origins.n, 1) AS origin_count,
       coalesce(routes.rate, (SELECT avg(rate) FROM routes)) AS route_rate, coalesce(routes.n, 1) AS route_count,
       coalesce(tails.rate, (SELECT avg(rate) FROM tails)) AS tail_rate, coalesce(tails.n, 1) AS tail_count
FROM planned_flights
LEFT JOIN origins USING (origin_airport)
LEFT JOIN routes USING (origin_airport, destination_airport)
LEFT JOIN tails USING (tail_number)
