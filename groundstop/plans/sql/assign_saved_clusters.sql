-- uses: located_plans AS located, nearest_centers
SELECT plan_id, o.center_id AS origin_cluster, d.center_id AS dest_cluster
FROM located
LEFT JOIN nearest_centers AS o ON o.lat = origin_lat AND o.lon = origin_lon
LEFT JOIN nearest_centers AS d ON d.lat = dest_lat AND d.lon = dest_lon
