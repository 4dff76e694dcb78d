-- Counts, precision, recall, F1 per detector at each distinct score as threshold.
WITH scores AS (SELECT * FROM detector_scores QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY score_id) = 1),
labels AS (SELECT flow_uid, label, CASE WHEN lower(regexp_replace(label, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = 'benign' THEN 0 ELSE 1 END AS y FROM (SELECT flow_uid, source_file, label, 0 AS d, row_number() OVER () AS r FROM flows UNION ALL SELECT flow_uid, source_file, label, 1, row_number() OVER () FROM flows_late) QUALIFY row_number() OVER (PARTITION BY flow_uid ORDER BY d, r) = 1),
joined AS (SELECT s.*, l.label, l.y FROM scores s JOIN labels l USING (flow_uid)),
d AS (SELECT detector, score, y FROM joined WHERE score IS NOT NULL),
t AS (SELECT DISTINCT detector, score AS threshold FROM d),
c AS (
    SELECT t.detector, t.threshold,
           count(*) FILTER (WHERE d.score >= t.threshold AND d.y = 1) AS tp,
           count(*) FILTER (WHERE d.score >= t.threshold AND d.y = 0) AS fp,
           count(*) FILTER (WHERE d.score < t.threshold AND d.y = 1) AS fn
    FROM t JOIN d USING (detector) GROUP BY t.detector, t.threshold
),
r AS (SELECT *, CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision,
                CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall FROM c)
SELECT detector, threshold, tp, fp, fn, precision, recall,
       CASE WHEN coalesce(precision, 0) + coalesce(recall, 0) = 0 THEN 0.0
            ELSE 2 * precision * recall / (precision + recall) END AS f1_score
FROM r
