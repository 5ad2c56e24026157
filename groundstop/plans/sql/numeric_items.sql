-- The eight report figures of each numeric column.
-- uses: column_profile
SELECT column_name, unnest(['count', 'mean', 'std', 'min', 'p25', 'p50', 'p75', 'max']) AS item,
       unnest([value_count, mean_value, std_value, min_value, p25, p50, p75, max_value]) AS figure
FROM column_profile WHERE kind = 'numeric'
