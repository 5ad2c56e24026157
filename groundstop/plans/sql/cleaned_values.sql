-- uses: clean_flights
SELECT * EXCLUDE (row_id) FROM clean_flights
