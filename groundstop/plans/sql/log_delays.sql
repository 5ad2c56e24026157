-- uses: delay_values AS profiled, cells
SELECT column_name AS series, ln(1 + number) AS number FROM cells WHERE cells.number > -1
