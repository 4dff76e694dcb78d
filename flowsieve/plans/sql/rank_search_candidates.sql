-- Per study and subset, the ten best candidates by mean F1, then population std of F1, then index.
WITH t AS (SELECT * FROM cv_trials QUALIFY row_number() OVER (PARTITION BY trial_id ORDER BY trial_id) = 1),
s AS (SELECT study_id, subset_id, candidate_index, min(params) AS params,
             avg(value) FILTER (WHERE metric = 'accuracy') AS mean_accuracy,
             stddev_samp(value) FILTER (WHERE metric = 'accuracy') AS std_accuracy,
             avg(value) FILTER (WHERE metric = 'precision') AS mean_precision,
             stddev_samp(value) FILTER (WHERE metric = 'precision') AS std_precision,
             avg(value) FILTER (WHERE metric = 'recall') AS mean_recall,
             stddev_samp(value) FILTER (WHERE metric = 'recall') AS std_recall,
             avg(value) FILTER (WHERE metric = 'f1') AS mean_f1,
             stddev_samp(value) FILTER (WHERE metric = 'f1') AS std_f1,
             stddev_pop(value) FILTER (WHERE metric = 'f1') AS std_population_f1
      FROM t WHERE value IS NOT NULL GROUP BY study_id, subset_id, candidate_index),
r AS (SELECT *, row_number() OVER (PARTITION BY study_id, subset_id
                                   ORDER BY mean_f1 DESC NULLS LAST, std_population_f1 ASC NULLS LAST,
                                            candidate_index) AS rank FROM s)
SELECT study_id, subset_id, rank::INTEGER AS rank, candidate_index, params, mean_accuracy, std_accuracy,
       mean_precision, std_precision, mean_recall, std_recall, mean_f1, std_f1, std_population_f1
FROM r WHERE rank <= 10
