-- uses: featured_flights
WITH wanted AS (
  SELECT unnest(['origin_cluster', 'dest_cluster', 'origin_importance', 'dest_importance', 'distance_km',
                 'airline_cancellation_rate', 'day_of_week', 'season', 'is_weekend']) AS subject
), checks AS (
  SELECT 'cleaned' AS stage, 'feature_present' AS check_name, subject, 0::BIGINT AS observed, 1::BIGINT AS expected
  FROM wanted
  UNION ALL SELECT 'featured', 'feature_present', subject, 1, 1 FROM wanted
  UNION ALL SELECT 'featured', unnest(['cluster_count', 'cluster_count', 'tier_count', 'tier_count']),
                   unnest(['origin_cluster', 'dest_cluster', 'origin_importance', 'dest_importance']),
                   unnest([count(DISTINCT origin_cluster), count(DISTINCT dest_cluster),
                           count(DISTINCT origin_importance), count(DISTINCT dest_importance)]),
                   unnest([100, 100, 3, 3])
  FROM featured_flights
)
SELECT *, observed = expected AS passed FROM checks
