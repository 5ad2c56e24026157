-- uses: delay_values AS profiled, column_profile
SELECT column_name, value_count, mean_value, std_value, min_value, p25, p50, p75, max_value FROM column_profile
