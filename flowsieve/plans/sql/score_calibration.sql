-- Reliability table: per detector and tenth of [0, 1], rows, attacks, attack share and mean score.
WITH scores AS (SELECT * FROM detector_scores QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY score_id) = 1),
labels AS (SELECT flow_uid, label, CASE WHEN lower(regexp_replace(label, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = 'benign' THEN 0 ELSE 1 END AS y FROM (SELECT flow_uid, source_file, label, 0 AS d, row_number() OVER () AS r FROM flows UNION ALL SELECT flow_uid, source_file, label, 1, row_number() OVER () FROM flows_late) QUALIFY row_number() OVER (PARTITION BY flow_uid ORDER BY d, r) = 1),
joined AS (SELECT s.*, l.label, l.y FROM scores s JOIN labels l USING (flow_uid)),
d AS (SELECT detector, y, score, least(floor(score * 10), 9)::INTEGER AS bin FROM joined
      WHERE score IS NOT NULL AND NOT isnan(score) AND score >= 0 AND score <= 1)
SELECT detector, bin, bin / 10 AS bin_low, (bin + 1) / 10 AS bin_high, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE y = 1)::BIGINT AS attacks, count(*) FILTER (WHERE y = 1) / count(*) AS attack_share,
       avg(score) AS mean_score, count(*) FILTER (WHERE y = 1) / count(*) - avg(score) AS gap
FROM d GROUP BY detector, bin
