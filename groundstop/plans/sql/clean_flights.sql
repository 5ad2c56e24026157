-- uses: flight_records AS records, cleaned_records
SELECT * FROM cleaned_records
