-- uses: featured_values AS profiled, column_description
SELECT * FROM column_description
