-- uses: evaluate_classifier
WITH classes AS (
  SELECT model_name, report_line,
         coalesce(correct / nullif(predictions, 0), 0) AS precision_value,
         coalesce(correct / nullif(support, 0), 0) AS recall_value,
         coalesce(2 * precision_value * recall_value / nullif(precision_value + recall_value, 0), 0) AS f1_value,
         support
  FROM (SELECT model_name, unnest(['0', '1']) AS report_line, unnest([tn, tp]) AS correct,
               unnest([tn + fn, tp + fp]) AS predictions, unnest([tn + fp, tp + fn]) AS support
        FROM evaluate_classifier)
)
SELECT * FROM classes
UNION ALL SELECT model_name, 'accuracy', accuracy, accuracy, accuracy, row_count FROM evaluate_classifier
UNION ALL SELECT model_name, 'macro_avg', avg(precision_value), avg(recall_value), avg(f1_value), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL SELECT model_name, 'weighted_avg', weighted_avg(precision_value, support),
                 weighted_avg(recall_value, support), weighted_avg(f1_value, support), sum(support)::BIGINT
FROM classes GROUP BY model_name
