-- uses: filled_plans, one_hot_levels, airport_traffic_tiers, seasons
WITH plans AS (
  SELECT plan_id,
         ['airline_' || airline, 'origin_importance_' || coalesce(o.tier, 'small'),
          'dest_importance_' || coalesce(d.tier, 'small'), 'season_' || season] AS own,
         (SELECT coalesce(list(indicator_name ORDER BY indicator_no), [])
          FROM one_hot_levels WHERE indicator_no IS NOT NULL) AS indicators
  FROM filled_plans
  LEFT JOIN seasons USING (flight_month)
  LEFT JOIN airport_traffic_tiers AS o ON o.airport_name = origin_airport_normalized
  LEFT JOIN airport_traffic_tiers AS d ON d.airport_name = destination_airport_normalized
)
SELECT plan_id, [list_contains(own, indicator)::INT FOR indicator IN indicators] AS indicator_values FROM plans
