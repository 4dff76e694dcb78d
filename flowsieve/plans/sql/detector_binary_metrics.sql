-- Rates and exact ROC-AUC (pairs of attack and benign rows, ties half) per detector.
WITH scores AS (SELECT * FROM detector_scores QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY score_id) = 1),
labels AS (SELECT flow_uid, label, CASE WHEN lower(regexp_replace(label, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = 'benign' THEN 0 ELSE 1 END AS y FROM (SELECT flow_uid, source_file, label, 0 AS d, row_number() OVER () AS r FROM flows UNION ALL SELECT flow_uid, source_file, label, 1, row_number() OVER () FROM flows_late) QUALIFY row_number() OVER (PARTITION BY flow_uid ORDER BY d, r) = 1),
joined AS (SELECT s.*, l.label, l.y FROM scores s JOIN labels l USING (flow_uid)),
d AS (SELECT * FROM joined WHERE score IS NOT NULL AND predicted IS NOT NULL),
c AS (
    SELECT detector, count(*) AS rows,
           count(*) FILTER (WHERE y = 0 AND predicted = 0) AS tn, count(*) FILTER (WHERE y = 0 AND predicted = 1) AS fp,
           count(*) FILTER (WHERE y = 1 AND predicted = 0) AS fn, count(*) FILTER (WHERE y = 1 AND predicted = 1) AS tp
    FROM d GROUP BY detector
),
pos AS (SELECT detector, score, count(*) AS n FROM d WHERE y = 1 GROUP BY ALL),
neg AS (SELECT detector, score, count(*) AS n FROM d WHERE y = 0 GROUP BY ALL),
auc AS (
    SELECT p.detector,
           sum(p.n * n.n * CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END)
           / (any_value(tp) + any_value(fn)) / (any_value(tn) + any_value(fp)) AS roc_auc
    FROM pos p JOIN neg n USING (detector) JOIN c USING (detector) GROUP BY p.detector
)
SELECT detector, rows,
       (tp + tn) / rows AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1_score,
       roc_auc,
       CASE WHEN fp + tn = 0 THEN NULL ELSE fp / (fp + tn) END AS false_positive_rate,
       CASE WHEN fn + tp = 0 THEN NULL ELSE fn / (fn + tp) END AS false_negative_rate
FROM c LEFT JOIN auc USING (detector)
