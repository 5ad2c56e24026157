-- uses: raw_values AS profiled, cells
SELECT column_name AS series, number FROM cells WHERE number IS NOT NULL
