-- uses: cleaned_values AS profiled, column_profile, numeric_items, text_shares, pairwise_correlations, class_balance
SELECT 'basic' AS report_section, 'flights' AS subject, unnest(['rows', 'columns', 'duplicates']) AS item,
       unnest([count(*), 31, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM profiled))])::DOUBLE AS figure
FROM profiled
UNION ALL SELECT 'missing', column_name, unnest(['count', 'pct']), unnest([missing_count, missing_pct])
FROM column_profile WHERE missing_count > 0
UNION ALL SELECT 'target', 'flight_status', flight_status::VARCHAR, flight_share FROM class_balance
UNION ALL SELECT 'numeric', * FROM numeric_items
UNION ALL SELECT 'distinct', column_name, 'count', unique_count FROM column_profile WHERE kind = 'text'
UNION ALL SELECT 'share', column_name, value_text, value_share FROM text_shares WHERE value_text IS NOT NULL
UNION ALL SELECT 'correlation', column_a, column_b, correlation FROM pairwise_correlations
