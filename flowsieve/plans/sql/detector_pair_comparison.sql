-- Right and wrong decisions of every two detectors on the flows that both scored.
WITH scores AS (SELECT * FROM detector_scores QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY score_id) = 1),
labels AS (SELECT flow_uid, label, CASE WHEN lower(regexp_replace(label, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = 'benign' THEN 0 ELSE 1 END AS y FROM (SELECT flow_uid, source_file, label, 0 AS d, row_number() OVER () AS r FROM flows UNION ALL SELECT flow_uid, source_file, label, 1, row_number() OVER () FROM flows_late) QUALIFY row_number() OVER (PARTITION BY flow_uid ORDER BY d, r) = 1),
joined AS (SELECT s.*, l.label, l.y FROM scores s JOIN labels l USING (flow_uid)),
latest AS (SELECT flow_uid, detector, predicted = y AS hit FROM joined WHERE score IS NOT NULL AND predicted IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY flow_uid, detector ORDER BY scored_at DESC, score_id DESC) = 1)
SELECT a.detector AS detector_a, b.detector AS detector_b, count(*) AS flows,
       count(*) FILTER (WHERE a.hit AND b.hit) AS both_right, count(*) FILTER (WHERE a.hit AND NOT b.hit) AS only_a_right,
       count(*) FILTER (WHERE b.hit AND NOT a.hit) AS only_b_right, count(*) FILTER (WHERE NOT a.hit AND NOT b.hit) AS both_wrong
FROM latest a JOIN latest b ON a.flow_uid = b.flow_uid AND a.detector < b.detector GROUP BY ALL
