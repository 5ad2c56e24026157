SELECT flight_status, count(*) AS flight_count, count(*) / sum(count(*)) OVER () AS flight_share
FROM flights GROUP BY flight_status
