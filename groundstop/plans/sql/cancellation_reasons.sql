SELECT (row_number() OVER (ORDER BY count(*) DESC, cancellation_reason NULLS LAST))::INT AS sort_rank,
       cancellation_reason, count(*) AS flight_count
FROM flights GROUP BY cancellation_reason
