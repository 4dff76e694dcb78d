-- Registry checks per detector.
WITH cols AS (SELECT list(column_name) AS names FROM (DESCRIBE flows)),
scores AS (SELECT * FROM detector_scores QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY score_id) = 1),
outside AS (
    SELECT d.detector, count(DISTINCT s.score_id) AS n
    FROM detectors d JOIN scores s USING (detector)
    WHERE s.scored_at < d.deployed_at OR (d.retired_at IS NOT NULL AND s.scored_at >= d.retired_at)
    GROUP BY d.detector
),
unknown AS (SELECT count(DISTINCT score_id) AS n FROM scores WHERE detector NOT IN (SELECT detector FROM detectors))
SELECT d.detector,
       len(list_filter(d.features, lambda x: NOT list_contains(cols.names, x))) = 0 AS features_known,
       len(list_distinct(d.features)) = len(d.features) AS features_distinct,
       d.feature_count = len(d.features) AS count_matches,
       d.threshold >= 0 AND d.threshold <= 1 AS threshold_ok,
       coalesce(o.n, 0) AS scores_outside_service,
       unknown.n AS unknown_detector_scores
FROM detectors d CROSS JOIN cols CROSS JOIN unknown LEFT JOIN outside o USING (detector)
