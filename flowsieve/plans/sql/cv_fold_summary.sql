-- Default-settings candidate (index 0): per study, subset and metric, fold count, mean, sample std and fold values.
WITH t AS (SELECT * FROM cv_trials QUALIFY row_number() OVER (PARTITION BY trial_id ORDER BY trial_id) = 1)
SELECT study_id, subset_id, metric, count(*)::BIGINT AS folds, avg(value) AS mean,
       CASE WHEN count(*) > 1 THEN stddev_samp(value) END AS std,
       list(value ORDER BY fold, value) AS fold_values
FROM t WHERE value IS NOT NULL AND candidate_index = 0
GROUP BY study_id, subset_id, metric
