-- uses: split_members
SELECT experiment,
       count(*) FILTER (split_name = 'train') AS train_rows,
       count(*) FILTER (split_name = 'train' AND flight_status = 1) AS train_cancelled,
       train_cancelled / nullif(train_rows, 0) AS train_rate,
       count(*) FILTER (split_name = 'test') AS test_rows,
       count(*) FILTER (split_name = 'test' AND flight_status = 1) AS test_cancelled,
       test_cancelled / nullif(test_rows, 0) AS test_rate,
       abs(train_rate - test_rate) AS rate_gap,
       coalesce(rate_gap <= 0.01, false) AS passed
FROM (SELECT DISTINCT experiment FROM split_lists)
LEFT JOIN (split_members JOIN flights USING (row_id)) USING (experiment)
GROUP BY experiment
