-- uses: delivered_fields
WITH judged AS (
  SELECT *, CASE
    WHEN len(fields) IS DISTINCT FROM 17 THEN 'bad_shape'
    WHEN list_bool_or([texts[i] IS NOT NULL AND try_cast(wholes[i] AS INT) IS NULL FOR i IN [1, 2, 4, 9, 16]])
      OR list_bool_or([texts[i] IS NOT NULL AND decimals[i] IS NULL FOR i IN [8, 11, 12, 13, 14, 15]])
      THEN 'bad_number'
    WHEN list_bool_or([texts[i] IS NULL FOR i IN [1, 2, 3, 4, 6, 7, 9, 16]]) THEN 'missing_value'
    WHEN wholes[9] NOT IN (0, 1) THEN 'bad_label'
    ELSE 'ok' END AS verdict
  FROM delivered_fields WHERE line_no <> 1
), accepted AS (
  SELECT line_id, wholes[1]::INT AS flight_month, wholes[2]::INT AS flight_day, texts[3] AS airline,
         wholes[4]::INT AS flight_number, texts[5] AS tail_number, texts[6] AS origin_airport,
         texts[7] AS destination_airport, decimals[8] AS scheduled_time, wholes[9]::INT AS flight_status,
         texts[10] AS cancellation_reason, decimals[11] AS air_system_delay, decimals[12] AS security_delay,
         decimals[13] AS airline_delay, decimals[14] AS late_aircraft_delay, decimals[15] AS weather_delay,
         wholes[16]::INT AS distance
  FROM judged WHERE verdict = 'ok'
)
SELECT * FROM (SELECT line_id, verdict FROM judged) LEFT JOIN accepted USING (line_id)
