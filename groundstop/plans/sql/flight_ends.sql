-- uses: impute_pre_departure
SELECT origin_airport_normalized AS airport_name, origin_lat AS latitude, origin_lon AS longitude,
       'origin' AS taken_from, row_id
FROM impute_pre_departure
UNION ALL
SELECT destination_airport_normalized, dest_lat, dest_lon, 'destination', row_id FROM impute_pre_departure
