-- Per study with classified random runs and each planned size 5, 8, 10, 12, 15, 20, 30: runs and wins over each reference.
WITH runs AS (SELECT * FROM experiment_runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY run_id) = 1),
ok AS (SELECT * FROM runs WHERE status = 'ok'),
refs AS (SELECT study_id,
                arg_min(f1_score, run_id) FILTER (WHERE experiment = 'Baseline_65') AS baseline_f1,
                arg_min(f1_score, run_id) FILTER (WHERE experiment = 'Top_10') AS top10_f1
         FROM ok WHERE experiment IN ('Baseline_65', 'Top_10') GROUP BY study_id
         HAVING count(*) FILTER (WHERE experiment = 'Baseline_65') > 0
            AND count(*) FILTER (WHERE experiment = 'Top_10') > 0),
c AS (SELECT r.study_id, r.feature_count, coalesce(r.f1_score - f.baseline_f1 > 0, false) AS bb,
             coalesce(r.f1_score - f.top10_f1 > 0, false) AS bt
      FROM ok r JOIN refs f USING (study_id) WHERE r.method = 'random'),
grid AS (SELECT s.study_id, z.feature_count
         FROM (SELECT DISTINCT study_id FROM c) s
         CROSS JOIN (SELECT unnest([5, 8, 10, 12, 15, 20, 30])::INTEGER AS feature_count) z)
SELECT g.study_id, g.feature_count, count(c.study_id)::BIGINT AS runs,
       count(*) FILTER (WHERE c.bb)::BIGINT AS beat_baseline, count(*) FILTER (WHERE c.bt)::BIGINT AS beat_top10
FROM grid g LEFT JOIN c ON c.study_id = g.study_id AND c.feature_count = g.feature_count
GROUP BY g.study_id, g.feature_count
