SELECT row_id, flight_status,
       count(*) OVER () / (count(DISTINCT flight_status) OVER () * count(*) OVER (PARTITION BY flight_status))
         AS balanced_weight,
       CASE WHEN flight_status = 1 THEN sum(1 - flight_status) OVER () / sum(flight_status) OVER () ELSE 1 END
         AS positive_factor,
       balanced_weight * positive_factor AS combined_weight
FROM flights
