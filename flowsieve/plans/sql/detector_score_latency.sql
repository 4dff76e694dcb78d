-- Nearest-rank median and 95th percentile, maximum and negative delays per detector.
WITH scores AS (SELECT * FROM detector_scores QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY score_id) = 1),
f AS (SELECT flow_uid, "timestamp" AS ts FROM (SELECT flow_uid, "timestamp", 0 AS d, row_number() OVER () AS r FROM flows
                                                UNION ALL SELECT flow_uid, "timestamp", 1, row_number() OVER () FROM flows_late)
      QUALIFY row_number() OVER (PARTITION BY flow_uid ORDER BY d, r) = 1),
d AS (SELECT s.detector, (epoch_us(s.scored_at) - epoch_us(f.ts)) / 1e6 AS delay FROM scores s JOIN f USING (flow_uid) WHERE f.ts IS NOT NULL),
c AS (SELECT *, cume_dist() OVER (PARTITION BY detector ORDER BY delay) AS cd FROM d)
SELECT detector, count(*) AS rows, min(delay) FILTER (WHERE cd >= 0.5) AS p50_delay,
       min(delay) FILTER (WHERE cd >= 0.95) AS p95_delay, max(delay) AS max_delay,
       count(*) FILTER (WHERE delay < 0) AS negative_delays
FROM c GROUP BY detector
