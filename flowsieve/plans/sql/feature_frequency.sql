-- Per study and feature: ok random runs containing it, their percent, counts per planned size, and a rank.
WITH runs AS (SELECT * FROM experiment_runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY run_id) = 1),
known AS (SELECT DISTINCT run_id FROM runs WHERE status = 'ok'),
r AS (SELECT study_id, run_id, feature_count FROM runs WHERE status = 'ok' AND method = 'random'),
sets AS (SELECT DISTINCT f.run_id,
                regexp_replace(f.feature_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS feature
         FROM (SELECT * FROM experiment_features QUALIFY row_number() OVER (PARTITION BY run_id, position ORDER BY run_id) = 1) f
         JOIN known USING (run_id)),
per_study AS (SELECT study_id, count(*) AS n FROM r GROUP BY study_id),
m AS (SELECT r.study_id, r.feature_count, s.feature FROM r JOIN sets s USING (run_id)),
agg AS (SELECT study_id, feature, count(*)::BIGINT AS appearances,
               count(*) FILTER (WHERE feature_count = 5)::BIGINT AS size_5,
               count(*) FILTER (WHERE feature_count = 8)::BIGINT AS size_8,
               count(*) FILTER (WHERE feature_count = 10)::BIGINT AS size_10,
               count(*) FILTER (WHERE feature_count = 12)::BIGINT AS size_12,
               count(*) FILTER (WHERE feature_count = 15)::BIGINT AS size_15,
               count(*) FILTER (WHERE feature_count = 20)::BIGINT AS size_20,
               count(*) FILTER (WHERE feature_count = 30)::BIGINT AS size_30
        FROM m GROUP BY study_id, feature)
SELECT a.study_id, a.feature,
       row_number() OVER (PARTITION BY a.study_id ORDER BY a.appearances DESC, a.feature)::INTEGER AS rank,
       a.appearances, a.appearances / p.n * 100.0 AS percent_of_runs,
       size_5, size_8, size_10, size_12, size_15, size_20, size_30
FROM agg a JOIN per_study p USING (study_id)
