-- uses: usable_forecasts
SELECT model_name, row_number() OVER falling AS point_no, score AS threshold,
       (sum(positives) OVER falling)::BIGINT AS tp, (sum(negatives) OVER falling)::BIGINT AS fp,
       tp / (tp + fp) AS precision_value,
       tp / nullif(sum(positives) OVER (PARTITION BY model_name), 0) AS recall_value,
       fp / nullif(sum(negatives) OVER (PARTITION BY model_name), 0) AS false_positive_rate
FROM (SELECT model_name, score, sum(flight_status) AS positives, sum(1 - flight_status) AS negatives
      FROM usable_forecasts GROUP BY ALL)
WINDOW falling AS (PARTITION BY model_name ORDER BY score DESC)
