-- Error rates and class totals per detector and per trained model.
WITH scores AS (SELECT * FROM detector_scores QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY score_id) = 1),
labels AS (SELECT flow_uid, label, CASE WHEN lower(regexp_replace(label, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = 'benign' THEN 0 ELSE 1 END AS y FROM (SELECT flow_uid, source_file, label, 0 AS d, row_number() OVER () AS r FROM flows UNION ALL SELECT flow_uid, source_file, label, 1, row_number() OVER () FROM flows_late) QUALIFY row_number() OVER (PARTITION BY flow_uid ORDER BY d, r) = 1),
joined AS (SELECT s.*, l.label, l.y FROM scores s JOIN labels l USING (flow_uid)),
runs AS (SELECT * FROM experiment_runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY run_id) = 1),
cells AS (
    SELECT 'detector' AS model_kind, detector AS model_id, NULL AS study_id, NULL AS experiment,
           count(*) FILTER (WHERE y = 0 AND predicted = 0) AS tn, count(*) FILTER (WHERE y = 0 AND predicted = 1) AS fp,
           count(*) FILTER (WHERE y = 1 AND predicted = 0) AS fn, count(*) FILTER (WHERE y = 1 AND predicted = 1) AS tp
    FROM joined WHERE score IS NOT NULL AND predicted IS NOT NULL GROUP BY detector
    UNION ALL
    SELECT 'run', run_id::VARCHAR, study_id, experiment, true_negatives, false_positives, false_negatives, true_positives
    FROM runs WHERE status = 'ok')
SELECT model_kind, model_id, study_id, experiment, tn + fp AS benign_total, fn + tp AS attack_total,
       fp AS false_positives, fn AS false_negatives,
       fp / nullif(tn + fp, 0) AS false_positive_rate, fn / nullif(fn + tp, 0) AS false_negative_rate
FROM cells WHERE tn + fp + fn + tp IS NOT NULL
