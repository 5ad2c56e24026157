-- uses: airline_stats
SELECT plan_id, airline,
       coalesce(airline_cancellation_rate, (SELECT avg(airline_cancellation_rate) FROM airline_stats))
         AS airline_cancellation_rate,
       coalesce(airline_flight_count, 1) AS airline_flight_count
FROM planned_flights LEFT JOIN airline_stats USING (airline)
