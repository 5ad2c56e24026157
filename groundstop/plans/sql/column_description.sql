-- uses: column_profile
SELECT column_name, value_count, CASE WHEN kind = 'text' THEN unique_count END AS unique_count,
       mode_text AS top_value, CASE WHEN kind = 'text' THEN mode_count END AS top_count,
       mean_value, std_value, min_value, p25, p50, p75, max_value
FROM column_profile
