-- The nearest stored centre for each position in the table "located".
SELECT lat, lon,
       (SELECT center_id FROM geo_centers
        ORDER BY (latitude - lat) * (latitude - lat) + (longitude - lon) * (longitude - lon), center_id
        LIMIT 1) AS center_id
FROM (SELECT origin_lat AS lat, origin_lon AS lon FROM located UNION SELECT dest_lat, dest_lon FROM located)
WHERE lat IS NOT NULL AND lon IS NOT NULL
