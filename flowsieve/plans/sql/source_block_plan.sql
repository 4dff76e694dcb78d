-- Sources by attack flows, with running shares of all attack and benign flows.
WITH store AS (SELECT *, lower(regexp_replace(label, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IS NOT DISTINCT FROM 'benign' AS benign FROM (
    SELECT flow_uid, label, source_ip, 0 AS d, row_number() OVER () AS r FROM flows
    UNION ALL
    SELECT flow_uid, label, source_ip, 1, row_number() OVER () FROM flows_late)
    QUALIFY row_number() OVER (PARTITION BY flow_uid ORDER BY d, r) = 1),
sources AS (SELECT source_ip, count(*) FILTER (WHERE NOT benign) AS attack_flows, count(*) FILTER (WHERE benign) AS benign_flows FROM store GROUP BY source_ip)
SELECT row_number() OVER ranked AS position, source_ip, attack_flows, benign_flows,
       sum(attack_flows) OVER ranked / (SELECT sum(attack_flows) FROM sources)::DOUBLE AS attack_stopped,
       sum(benign_flows) OVER ranked / nullif((SELECT sum(benign_flows) FROM sources), 0)::DOUBLE AS benign_lost
FROM sources WHERE attack_flows > 0
WINDOW ranked AS (ORDER BY attack_flows DESC, benign_flows, source_ip ROWS UNBOUNDED PRECEDING)
