-- uses: clean_flights AS located, route_lengths
SELECT row_id, origin_airport, destination_airport, distance_km
FROM located LEFT JOIN route_lengths USING (origin_lat, origin_lon, dest_lat, dest_lon)
