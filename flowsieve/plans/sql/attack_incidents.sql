-- Attack flows on a destination, split where the next one starts more than 5 minutes later.
WITH store AS (SELECT *, lower(regexp_replace(label, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS traffic FROM (
    SELECT flow_uid, source_file, label, "timestamp", destination_ip, source_ip, total_fwd_packets::BIGINT + total_backward_packets AS packets, 0 AS d, row_number() OVER () AS r FROM flows
    UNION ALL
    SELECT flow_uid, source_file, label, "timestamp", destination_ip, source_ip, total_fwd_packets::BIGINT + total_backward_packets, 1, row_number() OVER () FROM flows_late)
    QUALIFY row_number() OVER (PARTITION BY flow_uid ORDER BY d, r) = 1),
attacks AS (SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY destination_ip ORDER BY "timestamp") > INTERVAL 5 MINUTE AS fresh
            FROM store WHERE "timestamp" IS NOT NULL AND traffic IS DISTINCT FROM 'benign'),
numbered AS (SELECT *, count(*) FILTER (WHERE fresh) OVER (PARTITION BY destination_ip ORDER BY "timestamp") AS incident FROM attacks)
SELECT destination_ip, min("timestamp") AS started_at, max("timestamp") AS last_flow_at, count(*) AS flows,
       count(DISTINCT source_ip) AS sources, sum(packets)::BIGINT AS packets,
       coalesce(list_sort(list(DISTINCT traffic) FILTER (WHERE traffic IS NOT NULL)), []) AS attacks
FROM numbered GROUP BY destination_ip, incident
