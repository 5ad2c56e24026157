-- By brute force: every candidate is measured against every other.
WITH candidates AS (
  SELECT row_id, flight_month::DOUBLE AS month, flight_day::DOUBLE AS day, distance::DOUBLE AS miles,
         coalesce(nullif(scheduled_time::VARCHAR::DOUBLE, 'NaN'), (SELECT median(nullif(scheduled_time::VARCHAR::DOUBLE, 'NaN')) FROM flights), 0)
           AS minutes
  FROM flights WHERE flight_status = 1
), pairs AS (
  SELECT a.row_id, b.row_id AS neighbour_row_id,
         (a.month - b.month) ^ 2 + (a.day - b.day) ^ 2 + (a.minutes - b.minutes) ^ 2 + (a.miles - b.miles) ^ 2
           AS squared
  FROM candidates AS a JOIN candidates AS b ON a.row_id <> b.row_id
)
SELECT row_id,
       (row_number() OVER (PARTITION BY row_id ORDER BY squared, neighbour_row_id))::INT AS neighbour_rank,
       neighbour_row_id, sqrt(squared) AS separation
FROM pairs
QUALIFY neighbour_rank <= 5
