-- uses: usable_forecasts
SELECT model_name, len([edge FOR edge IN range(1, 10) IF score > edge / 10])::INT AS bin_no, count(*) AS row_count,
       avg(score) AS mean_score, avg(flight_status) AS cancellation_rate
FROM usable_forecasts GROUP BY ALL
