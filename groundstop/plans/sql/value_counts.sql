-- uses: raw_values AS profiled, ranked_values
SELECT column_name, text AS value_text, frequency AS flight_count, value_share AS flight_share, sort_rank
FROM ranked_values WHERE column_name IN ('airline', 'origin_airport', 'destination_airport', 'tail_number')
