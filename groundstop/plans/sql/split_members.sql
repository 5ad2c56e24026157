-- One row per experiment, side and flight.
SELECT DISTINCT experiment, split_name, row_id FROM split_lists
WHERE split_name IN ('train', 'test') AND row_id IN (SELECT row_id FROM flights)
