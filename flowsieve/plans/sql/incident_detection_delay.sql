-- Incidents as in attack_incidents, each with every detector and its first alert.
WITH store AS (SELECT *, lower(regexp_replace(label, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS traffic FROM (
    SELECT flow_uid, label, "timestamp", destination_ip, 0 AS d, row_number() OVER () AS r FROM flows
    UNION ALL
    SELECT flow_uid, label, "timestamp", destination_ip, 1, row_number() OVER () FROM flows_late)
    QUALIFY row_number() OVER (PARTITION BY flow_uid ORDER BY d, r) = 1),
attacks AS (SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY destination_ip ORDER BY "timestamp") > INTERVAL 5 MINUTE AS fresh
            FROM store WHERE "timestamp" IS NOT NULL AND traffic IS DISTINCT FROM 'benign'),
numbered AS (SELECT *, count(*) FILTER (WHERE fresh) OVER (PARTITION BY destination_ip ORDER BY "timestamp") AS incident FROM attacks),
incidents AS (SELECT destination_ip, incident, min("timestamp") AS started_at, count(*) AS flows FROM numbered GROUP BY ALL),
scores AS (SELECT DISTINCT score_id, flow_uid, detector, predicted, scored_at FROM detector_scores WHERE predicted IS NOT NULL),
seen AS (SELECT destination_ip, incident, detector, count(DISTINCT flow_uid) AS scored_flows,
                count(DISTINCT flow_uid) FILTER (WHERE predicted = 1) AS flagged_flows, min(scored_at) FILTER (WHERE predicted = 1) AS first_alert_at
         FROM numbered JOIN scores USING (flow_uid) GROUP BY ALL)
SELECT destination_ip, started_at, detector, flows, coalesce(scored_flows, 0) AS scored_flows, coalesce(flagged_flows, 0) AS flagged_flows,
       first_alert_at, (epoch_us(first_alert_at) - epoch_us(started_at)) / 1e6 AS delay_seconds
FROM incidents CROSS JOIN (SELECT DISTINCT detector FROM detectors) LEFT JOIN seen USING (destination_ip, incident, detector)
