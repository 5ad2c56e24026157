-- uses: flight_records AS records, records_without_nan
SELECT (row_number() OVER (ORDER BY row_id))::INT AS sort_rank, * FROM records_without_nan ORDER BY row_id LIMIT 5
