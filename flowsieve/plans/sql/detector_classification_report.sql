-- Per detector: class rows, accuracy row, macro and weighted averages.
WITH scores AS (SELECT * FROM detector_scores QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY score_id) = 1),
labels AS (SELECT flow_uid, label, CASE WHEN lower(regexp_replace(label, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = 'benign' THEN 0 ELSE 1 END AS y FROM (SELECT flow_uid, source_file, label, 0 AS d, row_number() OVER () AS r FROM flows UNION ALL SELECT flow_uid, source_file, label, 1, row_number() OVER () FROM flows_late) QUALIFY row_number() OVER (PARTITION BY flow_uid ORDER BY d, r) = 1),
joined AS (SELECT s.*, l.label, l.y FROM scores s JOIN labels l USING (flow_uid)),
c AS (
    SELECT detector,
           count(*) FILTER (WHERE y = 0 AND predicted = 0)::DOUBLE AS tn, count(*) FILTER (WHERE y = 0 AND predicted = 1)::DOUBLE AS fp,
           count(*) FILTER (WHERE y = 1 AND predicted = 0)::DOUBLE AS fn, count(*) FILTER (WHERE y = 1 AND predicted = 1)::DOUBLE AS tp
    FROM joined WHERE score IS NOT NULL AND predicted IS NOT NULL GROUP BY detector
),
m AS (
    SELECT detector, tn + fp AS s0, tp + fn AS s1, tn + fp + fn + tp AS n,
           CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
           CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
           CASE WHEN 2 * tn + fn + fp = 0 THEN 0.0 ELSE 2 * tn / (2 * tn + fn + fp) END AS f0,
           CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
           CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
           CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
           (tp + tn) / (tn + fp + fn + tp) AS acc
    FROM c
)
SELECT detector, '0' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1_score, s0 AS support FROM m
UNION ALL SELECT detector, '1', p1, r1, f1, s1 FROM m
UNION ALL SELECT detector, 'accuracy', acc, acc, acc, acc FROM m
UNION ALL SELECT detector, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM m
UNION ALL SELECT detector, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f0 * s0 + f1 * s1) / n, n FROM m
