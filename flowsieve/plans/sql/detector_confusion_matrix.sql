-- Confusion counts per detector (decided rows joined to flow labels).
WITH scores AS (SELECT * FROM detector_scores QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY score_id) = 1),
labels AS (SELECT flow_uid, label, CASE WHEN lower(regexp_replace(label, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = 'benign' THEN 0 ELSE 1 END AS y FROM (SELECT flow_uid, source_file, label, 0 AS d, row_number() OVER () AS r FROM flows UNION ALL SELECT flow_uid, source_file, label, 1, row_number() OVER () FROM flows_late) QUALIFY row_number() OVER (PARTITION BY flow_uid ORDER BY d, r) = 1),
joined AS (SELECT s.*, l.label, l.y FROM scores s JOIN labels l USING (flow_uid))
SELECT detector,
       count(*) FILTER (WHERE y = 0 AND predicted = 0) AS true_negatives,
       count(*) FILTER (WHERE y = 0 AND predicted = 1) AS false_positives,
       count(*) FILTER (WHERE y = 1 AND predicted = 0) AS false_negatives,
       count(*) FILTER (WHERE y = 1 AND predicted = 1) AS true_positives
FROM joined WHERE score IS NOT NULL AND predicted IS NOT NULL GROUP BY detector
