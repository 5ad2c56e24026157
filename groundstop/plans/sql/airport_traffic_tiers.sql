-- uses: flight_ends
SELECT airport_name,
       count(*) FILTER (taken_from = 'origin') AS departures,
       count(*) FILTER (taken_from = 'destination') AS arrivals,
       count(*) AS traffic,
       (row_number() OVER (ORDER BY count(*) DESC, airport_name))::INT AS traffic_rank,
       CASE WHEN traffic_rank <= 20 THEN 'large' WHEN traffic_rank <= 100 THEN 'medium' ELSE 'small' END AS tier
FROM flight_ends GROUP BY airport_name
