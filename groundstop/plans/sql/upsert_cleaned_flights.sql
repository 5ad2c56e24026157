-- uses: current_records AS records, cleaned_records
SELECT *,
       CASE WHEN row_id NOT IN (SELECT row_id FROM flight_updates) THEN 'kept'
            WHEN row_id IN (SELECT row_id FROM flights) THEN 'updated'
            ELSE 'inserted' END AS change_kind
FROM cleaned_records
