-- The table "located" with its airport features.
-- uses: route_lengths, nearest_centers, airport_traffic_tiers
SELECT located.* REPLACE (upper(origin_state) AS origin_state, upper(destination_state) AS destination_state),
       o.center_id AS origin_cluster, d.center_id AS dest_cluster,
       coalesce(origin_tier.tier, 'small') AS origin_importance,
       coalesce(dest_tier.tier, 'small') AS dest_importance,
       distance_km,
       (upper(origin_state) = upper(destination_state))::INT AS same_state
FROM located
LEFT JOIN route_lengths USING (origin_lat, origin_lon, dest_lat, dest_lon)
LEFT JOIN nearest_centers AS o ON o.lat = origin_lat AND o.lon = origin_lon
LEFT JOIN nearest_centers AS d ON d.lat = dest_lat AND d.lon = dest_lon
LEFT JOIN airport_traffic_tiers AS origin_tier ON origin_tier.airport_name = origin_airport_normalized
LEFT JOIN airport_traffic_tiers AS dest_tier ON dest_tier.airport_name = destination_airport_normalized
