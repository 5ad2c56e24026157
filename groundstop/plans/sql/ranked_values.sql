-- uses: cells
SELECT column_name, kind, number, text, count(*) AS frequency,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS value_share,
       count(*) OVER (PARTITION BY column_name) AS unique_count,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, number, text) AS sort_rank
FROM cells WHERE text IS NOT NULL
GROUP BY column_name, kind, number, text
