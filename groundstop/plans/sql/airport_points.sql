-- uses: flight_ends
SELECT * FROM flight_ends
QUALIFY row_number() OVER (PARTITION BY airport_name ORDER BY taken_from <> 'origin', row_id) = 1
