-- Nine metrics of the ok random runs per study: runs, min, max, mean, median and sample std.
WITH runs AS (SELECT * FROM experiment_runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY run_id) = 1),
r AS (SELECT study_id, accuracy::DOUBLE AS accuracy, precision::DOUBLE AS precision, recall::DOUBLE AS recall,
             f1_score::DOUBLE AS f1_score, roc_auc::DOUBLE AS roc_auc, false_positives::DOUBLE AS false_positives,
             false_negatives::DOUBLE AS false_negatives, training_time_seconds::DOUBLE AS training_time_seconds,
             test_prediction_time_seconds::DOUBLE AS test_prediction_time_seconds
      FROM runs WHERE status = 'ok' AND method = 'random'),
long AS (UNPIVOT r ON accuracy, precision, recall, f1_score, roc_auc, false_positives, false_negatives,
                     training_time_seconds, test_prediction_time_seconds INTO NAME metric VALUE value)
SELECT study_id, metric, count(value)::BIGINT AS runs, min(value) AS min, max(value) AS max, avg(value) AS mean,
       quantile_cont(value, 0.5) AS median, CASE WHEN count(value) > 1 THEN stddev_samp(value) END AS std
FROM long WHERE value IS NOT NULL GROUP BY study_id, metric
