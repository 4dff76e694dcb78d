-- The 20 destinations with most distinct flows, distinct sources and attack share.
WITH store AS (
    SELECT * FROM (SELECT flow_uid, destination_ip, source_ip, label, 0 AS d, row_number() OVER () AS r FROM flows
                   UNION ALL SELECT flow_uid, destination_ip, source_ip, label, 1, row_number() OVER () FROM flows_late)
    QUALIFY row_number() OVER (PARTITION BY flow_uid ORDER BY d, r) = 1
),
per AS (
    SELECT destination_ip, count(*) AS flows, count(DISTINCT source_ip) AS distinct_sources,
           avg(CASE WHEN lower(regexp_replace(label, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = 'benign' THEN 0 ELSE 1 END) AS attack_share
    FROM store GROUP BY destination_ip
)
SELECT row_number() OVER (ORDER BY flows DESC, destination_ip ASC NULLS LAST)::INTEGER AS rank, *
FROM per ORDER BY flows DESC, destination_ip ASC NULLS LAST LIMIT 20
