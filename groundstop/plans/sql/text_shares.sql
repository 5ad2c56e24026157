-- uses: column_profile, ranked_values
SELECT column_name, coalesce(sort_rank, 1)::INT AS sort_rank, text AS value_text, value_share, profile.unique_count
FROM column_profile AS profile
LEFT JOIN (SELECT * FROM ranked_values WHERE unique_count < 20 OR sort_rank <= 5) USING (column_name)
WHERE profile.kind = 'text'
