-- Runs whose stored rows break a rule, with the number of violations.
WITH runs AS (SELECT DISTINCT ON (run_id) * FROM experiment_runs),
feats AS (
  SELECT DISTINCT ON (run_id, position) run_id, position, importance,
    regexp_replace(feature_name, '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS feature
  FROM experiment_features),
trials AS (SELECT DISTINCT ON (trial_id) * FROM cv_trials),
model AS (
  SELECT column_name AS feature FROM (DESCRIBE flows)
  WHERE column_name NOT IN ('flow_uid', 'source_file', 'flow_id', 'source_ip', 'source_port', 'destination_ip', 'destination_port', 'timestamp', 'label',
    'bwd_psh_flags', 'fwd_urg_flags', 'bwd_urg_flags', 'fin_flag_count', 'psh_flag_count', 'ece_flag_count', 'fwd_avg_bytes_per_bulk',
    'fwd_avg_packets_per_bulk', 'fwd_avg_bulk_rate', 'bwd_avg_bytes_per_bulk', 'bwd_avg_packets_per_bulk', 'bwd_avg_bulk_rate')),
unknown AS (
  SELECT run_id, count(*) AS violations FROM (SELECT run_id FROM feats UNION ALL SELECT run_id FROM trials)
  WHERE run_id NOT IN (SELECT run_id FROM runs) GROUP BY 1),
sizes AS (SELECT run_id, count(*) AS n FROM feats GROUP BY 1),
ranks AS (
  SELECT run_id, n - count(*) FILTER (WHERE position BETWEEN 1 AND n) AS violations FROM feats JOIN sizes USING (run_id) GROUP BY run_id, n),
repeated AS (
  SELECT run_id, count(*) AS violations FROM (SELECT run_id FROM feats GROUP BY run_id, feature HAVING count(*) > 1) GROUP BY 1),
baseline AS (SELECT run_id FROM runs WHERE experiment = 'Baseline_65'),
differing AS (
  SELECT run_id, feature FROM baseline, model
  WHERE NOT EXISTS (SELECT 1 FROM feats f WHERE f.run_id = baseline.run_id AND f.feature = model.feature)
  UNION
  SELECT run_id, feature FROM feats WHERE run_id IN (SELECT run_id FROM baseline) AND feature NOT IN (SELECT feature FROM model)),
figures AS (
  SELECT run_id, unnest([accuracy, precision, recall, f1_score, roc_auc, true_negatives, false_positives, false_negatives, true_positives,
    training_time_seconds, test_prediction_time_seconds]) AS value FROM runs
  UNION ALL SELECT run_id, importance FROM feats
  UNION ALL SELECT run_id, value FROM trials),
not_finite AS (
  SELECT run_id, count(*) AS violations FROM figures
  WHERE run_id IN (SELECT run_id FROM runs WHERE status = 'ok') AND NOT coalesce(isfinite(value), false) GROUP BY 1)
SELECT run_id, rule, violations FROM (
  SELECT run_id, 'unknown_run' AS rule, violations FROM unknown
  UNION ALL SELECT run_id, 'ranks', violations FROM ranks
  UNION ALL SELECT run_id, 'repeated_feature', violations FROM repeated
  UNION ALL SELECT run_id, 'feature_set', count(*) FROM differing GROUP BY run_id
  UNION ALL SELECT run_id, 'not_finite', violations FROM not_finite)
WHERE violations > 0
