-- A Gaussian kernel estimate for each series of the table "numbers", from every value at every point.
WITH ranges AS (
  SELECT series, count(*) AS n, stddev_samp(number) * count(*) ^ (-0.2) AS h,
         min(number) - 3 * h AS lo, max(number) + 3 * h AS hi
  FROM numbers GROUP BY series HAVING min(number) < max(number)
), grid AS (
  SELECT *, lo + point_no * (hi - lo) / 199 AS x FROM (SELECT *, unnest(range(200))::INT AS point_no FROM ranges)
), heights AS (
  SELECT series, point_no, x, sum(copies * exp(-0.5 * ((x - number) / h) ^ 2) / (n * h * sqrt(2 * pi()))) AS height
  FROM grid JOIN (SELECT series, number, count(*) AS copies FROM numbers GROUP BY ALL) USING (series)
  GROUP BY ALL
)
SELECT series, point_no, x, CASE WHEN height < 1e-12 THEN 0 ELSE height END AS density FROM heights
