-- uses: featured_values AS profiled, ranked_values
SELECT column_name AS feature, sort_rank::INT AS sort_rank, number AS value_number,
       CASE WHEN kind = 'text' THEN text END AS value_text, value_share
FROM ranked_values
WHERE sort_rank <= 5
  AND column_name IN ('origin_cluster', 'dest_cluster', 'origin_importance', 'dest_importance', 'distance_km',
                      'airline_cancellation_rate', 'day_of_week', 'season', 'is_weekend')
