-- uses: impute_pre_departure, airport_traffic_tiers, seasons
WITH categories AS (
  SELECT airline, o.tier AS origin_importance, d.tier AS dest_importance, season::VARCHAR AS season
  FROM impute_pre_departure
  LEFT JOIN seasons USING (flight_month)
  JOIN airport_traffic_tiers AS o ON o.airport_name = origin_airport_normalized
  JOIN airport_traffic_tiers AS d ON d.airport_name = destination_airport_normalized
), levels AS (
  SELECT feature, level_text, count(*) AS flight_count,
         row_number() OVER (PARTITION BY feature ORDER BY level_text) > 1 AS kept,
         list_position(['airline', 'origin_importance', 'dest_importance', 'season'], feature) AS feature_no
  FROM (UNPIVOT categories ON COLUMNS(*) INTO NAME feature VALUE level_text)
  GROUP BY feature, level_text
)
SELECT feature, level_text, flight_count,
       CASE WHEN kept THEN feature || '_' || level_text END AS indicator_name,
       CASE WHEN kept THEN row_number() OVER (PARTITION BY kept ORDER BY feature_no, level_text) END::INT
         AS indicator_no
FROM levels
