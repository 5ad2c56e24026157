SELECT * EXCLUDE (row_id) FROM flights
