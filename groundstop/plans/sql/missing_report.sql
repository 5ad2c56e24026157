-- uses: raw_values AS profiled, column_profile
SELECT column_name, missing_count, missing_pct,
       (row_number() OVER (ORDER BY missing_count DESC, column_name))::INT AS sort_rank
FROM column_profile WHERE missing_count > 0
