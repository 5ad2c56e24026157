-- uses: split_months AS numbers, binned_numbers
WITH bins AS (
  SELECT series AS experiment, bin_no, lower_edge, upper_edge,
         count(*) FILTER (split_name = 'train') AS train_count, count(*) FILTER (split_name = 'test') AS test_count
  FROM binned_numbers GROUP BY ALL
)
SELECT *, train_count / nullif(sum(train_count) OVER (PARTITION BY experiment), 0) AS train_share,
       test_count / nullif(sum(test_count) OVER (PARTITION BY experiment), 0) AS test_share
FROM bins
