-- uses: split_members
SELECT experiment AS series, split_name, flight_month::DOUBLE AS number FROM split_members JOIN flights USING (row_id)
