-- Vincenty's iteration for each pair of positions in the table "located". Not for antipodal pairs.
WITH RECURSIVE pairs AS (
  SELECT DISTINCT origin_lat, origin_lon, dest_lat, dest_lon, 1 / 298.257223563 AS f,
         atan((1 - f) * tan(radians(least(origin_lat, dest_lat)))) AS u,
         atan((1 - f) * tan(radians(greatest(origin_lat, dest_lat)))) AS v,
         radians(abs(dest_lon - origin_lon)) AS span
  FROM located WHERE origin_lat + origin_lon + dest_lat + dest_lon IS NOT NULL
), steps AS (
  SELECT *, 0 AS step, span AS turn, NULL::DOUBLE AS distance_km FROM pairs
  UNION ALL
  SELECT origin_lat, origin_lon, dest_lat, dest_lon, f, u, v, span, step + 1,
         span + (1 - k) * f * sin_bearing * (arc + k * sin(arc) * (mid + k * cos(arc) * (2 * mid ^ 2 - 1))),
         6378.137 * (1 - f) * a * (arc - b * sin(arc) * (mid + b / 4 * (cos(arc) * (2 * mid ^ 2 - 1)
           - b / 6 * mid * (4 * sin(arc) ^ 2 - 3) * (4 * mid ^ 2 - 3))))
  FROM (
    SELECT *, 1 - sin_bearing ^ 2 AS cos2,
           CASE WHEN cos2 = 0 THEN 0 ELSE cos(arc) - 2 * sin(u) * sin(v) / cos2 END AS mid,
           f / 16 * cos2 * (4 + f * (4 - 3 * cos2)) AS k,
           cos2 * (1 / (1 - f) ^ 2 - 1) AS w,
           1 + w / 16384 * (4096 + w * (-768 + w * (320 - 175 * w))) AS a,
           w / 1024 * (256 + w * (-128 + w * (74 - 47 * w))) AS b
    FROM (
      SELECT *,
             atan2(sqrt((cos(v) * sin(turn)) ^ 2 + (cos(u) * sin(v) - sin(u) * cos(v) * cos(turn)) ^ 2),
                   sin(u) * sin(v) + cos(u) * cos(v) * cos(turn)) AS arc,
             CASE WHEN arc = 0 THEN 0 ELSE cos(u) * cos(v) * sin(turn) / sin(arc) END AS sin_bearing
      FROM steps WHERE step < 20))
)
SELECT origin_lat, origin_lon, dest_lat, dest_lon, distance_km FROM steps WHERE step = 20
