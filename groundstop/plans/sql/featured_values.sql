-- uses: featured_flights
SELECT * EXCLUDE (row_id) FROM featured_flights
