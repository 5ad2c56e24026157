-- uses: featured_flights
WITH levels AS (
  SELECT flight_status, COLUMNS('^(day_of_week|season|is_weekend|same_state)$|_(cluster|importance)$')::VARCHAR
  FROM featured_flights
)
SELECT feature, level_text, count(*) AS flight_count, sum(flight_status)::BIGINT AS cancelled,
       avg(flight_status) AS cancellation_rate
FROM (UNPIVOT levels ON COLUMNS(* EXCLUDE (flight_status)) INTO NAME feature VALUE level_text)
GROUP BY ALL
