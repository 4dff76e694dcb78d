-- Daily volume, mean score, alert rate, attack share and mean-score change per detector.
WITH scores AS (SELECT * FROM detector_scores QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY score_id) = 1),
labels AS (SELECT flow_uid, label, CASE WHEN lower(regexp_replace(label, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = 'benign' THEN 0 ELSE 1 END AS y FROM (SELECT flow_uid, source_file, label, 0 AS d, row_number() OVER () AS r FROM flows UNION ALL SELECT flow_uid, source_file, label, 1, row_number() OVER () FROM flows_late) QUALIFY row_number() OVER (PARTITION BY flow_uid ORDER BY d, r) = 1),
joined AS (SELECT s.*, l.label, l.y FROM scores s JOIN labels l USING (flow_uid)),
daily AS (
    SELECT detector, CAST(scored_at AS DATE) AS day, count(*) AS scores, count(*) FILTER (WHERE score IS NULL) AS null_scores,
           avg(score) AS mean_score,
           count(*) FILTER (WHERE predicted = 1) / count(predicted) AS alert_rate,
           avg(y) AS attack_share
    FROM joined GROUP BY ALL
)
SELECT *, mean_score - lag(mean_score) OVER (PARTITION BY detector ORDER BY day) AS mean_score_change FROM daily
