-- uses: raw_values AS profiled, column_profile
SELECT column_name, missing_count, strategy FROM column_profile
