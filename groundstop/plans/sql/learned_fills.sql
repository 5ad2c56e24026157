-- uses: clean_flights
SELECT median(scheduled_time) AS scheduled_time,
       median(origin_lat) AS origin_lat, favg(origin_lon) AS origin_lon,
       median(dest_lat) AS dest_lat, favg(dest_lon) AS dest_lon
FROM clean_flights
