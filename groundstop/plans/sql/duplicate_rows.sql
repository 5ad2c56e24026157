-- uses: flight_records AS records, records_without_nan
SELECT coalesce(sum(copies), 0)::BIGINT AS row_count, count(*) AS distinct_count,
       row_count - distinct_count AS duplicate_count, count(*) FILTER (copies > 1) AS repeated_groups
FROM (SELECT * EXCLUDE (row_id), count(*) AS copies FROM records_without_nan GROUP BY ALL)
