-- uses: featured_values AS profiled, cells, feature_checks, split_balance, featured_flights AS audited, split_leaks
WITH counted AS (
  SELECT 'missing_values' AS check_name, column_name AS subject, (count(*) - count(text))::DOUBLE AS observed
  FROM cells GROUP BY column_name
  UNION ALL SELECT 'duplicates', 'flights', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM profiled))
  FROM profiled
  UNION ALL SELECT unnest(['split_overlap', 'temporal_leak', 'constant_label']), experiment,
                   unnest([overlap_count, temporal_leak::INT, len(suspect_columns)])
  FROM split_leaks
)
SELECT *, observed = 0 AS passed FROM counted
UNION ALL SELECT check_name, subject, observed, passed FROM feature_checks WHERE stage = 'featured'
UNION ALL SELECT 'split_gap', experiment, rate_gap, passed FROM split_balance
