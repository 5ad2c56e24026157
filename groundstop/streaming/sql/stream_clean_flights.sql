-- uses: clean_flights
SELECT * FROM clean_flights
