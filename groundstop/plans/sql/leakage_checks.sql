-- uses: all_flight_columns AS audited, split_leaks
SELECT * FROM split_leaks
