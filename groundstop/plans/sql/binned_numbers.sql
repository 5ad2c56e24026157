-- The table "numbers" with the bin of each number within its series.
WITH ranges AS (
  SELECT series, min(number) AS lo, max(number) AS hi,
         quantile_cont(number, 0.75) - quantile_cont(number, 0.25) AS iqr,
         CASE WHEN lo = hi THEN 1
              ELSE ceil(greatest(log2(count(*)) + 1, (hi - lo) * cbrt(count(*)) / nullif(2 * iqr, 0)))
         END::BIGINT AS bin_total
  FROM numbers GROUP BY series
)
SELECT numbers.*, bin_total,
       CASE WHEN number = hi THEN bin_total - 1 ELSE floor((number - lo) * bin_total / (hi - lo)) END::BIGINT AS bin_no,
       lo + bin_no * (hi - lo) / bin_total AS lower_edge,
       lo + (bin_no + 1) * (hi - lo) / bin_total AS upper_edge
FROM numbers JOIN ranges USING (series)
