-- Each ok random run against its study's Baseline_65 and Top_10 runs by F1 (studies having both).
WITH runs AS (SELECT * FROM experiment_runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY run_id) = 1),
ok AS (SELECT * FROM runs WHERE status = 'ok'),
refs AS (SELECT study_id,
                arg_min(f1_score, run_id) FILTER (WHERE experiment = 'Baseline_65') AS baseline_f1,
                arg_min(f1_score, run_id) FILTER (WHERE experiment = 'Top_10') AS top10_f1
         FROM ok WHERE experiment IN ('Baseline_65', 'Top_10') GROUP BY study_id
         HAVING count(*) FILTER (WHERE experiment = 'Baseline_65') > 0
            AND count(*) FILTER (WHERE experiment = 'Top_10') > 0),
d AS (SELECT r.study_id, r.experiment, r.feature_count,
             r.f1_score - f.baseline_f1 AS delta_vs_baseline, r.f1_score - f.top10_f1 AS delta_vs_top10
      FROM ok r JOIN refs f USING (study_id) WHERE r.method = 'random')
SELECT study_id, experiment, feature_count, delta_vs_baseline, delta_vs_top10,
       CASE WHEN delta_vs_baseline > 1e-4 THEN 'Better' WHEN delta_vs_baseline < -1e-4 THEN 'Worse'
            ELSE 'Approximately equal' END AS status_vs_baseline,
       CASE WHEN delta_vs_top10 > 1e-4 THEN 'Better' WHEN delta_vs_top10 < -1e-4 THEN 'Worse'
            ELSE 'Approximately equal' END AS status_vs_top10,
       coalesce(delta_vs_baseline > 0, false) AS beats_baseline,
       coalesce(delta_vs_top10 > 0, false) AS beats_top10
FROM d
