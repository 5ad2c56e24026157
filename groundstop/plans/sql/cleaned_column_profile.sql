-- The analysis of missing values, without its random examples.
-- uses: cleaned_values AS profiled, column_profile
SELECT column_name, (row_number() OVER (ORDER BY missing_count DESC, column_name))::INT AS sort_rank, kind,
       missing_count, missing_pct, unique_count, min_value, p50 AS median_value, max_value,
       mode_number, mode_text, strategy
FROM column_profile
