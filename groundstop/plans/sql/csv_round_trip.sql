-- uses: all_flight_columns AS records, records_without_nan
SELECT * FROM records_without_nan
