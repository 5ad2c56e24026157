-- uses: event_values AS profiled, column_profile
SELECT column_name, kind, missing_count, missing_pct, unique_count, min_value, p50 AS median_value, max_value,
       mode_number, mode_text, strategy
FROM column_profile
