-- Each flight's newest update, or its original record if it has none.
-- uses: flight_records
WITH winners AS (
  SELECT * EXCLUDE (update_id, reported_at) FROM flight_updates
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY reported_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT * FROM winners
UNION ALL SELECT * FROM flight_records WHERE row_id NOT IN (SELECT row_id FROM winners)
