-- uses: raw_numbers AS numbers, binned_numbers
SELECT series AS column_name, bin_no, bin_total, lower_edge, upper_edge, count(*) AS value_count
FROM binned_numbers GROUP BY ALL
