-- uses: cells
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.number + b.number) AS pair_count,
       nullif(corr(a.number, b.number), 'NaN') AS correlation
FROM cells AS a JOIN cells AS b USING (row_no)
WHERE a.kind = 'numeric' AND b.kind = 'numeric'
GROUP BY ALL
