-- Benign, attack and other rows per file of flows and flows_lab.
WITH both_tables AS (SELECT source_file, label FROM flows UNION ALL SELECT source_file, label FROM flows_lab),
cleaned AS (SELECT source_file, lower(regexp_replace(label, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS c FROM both_tables),
counted AS (
    SELECT source_file, count(*) FILTER (WHERE c = 'benign') AS benign_rows,
           count(*) FILTER (WHERE c IN ('dns', 'ldap', 'mssql', 'netbios', 'ntp', 'portmap', 'snmp', 'syn', 'tftp', 'udp', 'udplag', 'udp-lag')
                                  OR contains(c, 'ddos') OR starts_with(c, 'drdos')) AS attack_rows, count(*) AS all_rows
    FROM cleaned GROUP BY source_file)
SELECT source_file, benign_rows, attack_rows, all_rows - benign_rows - attack_rows AS other_rows,
       CASE WHEN benign_rows > 0 AND attack_rows > 0 THEN 'Both Benign and attack traffic' WHEN benign_rows = all_rows THEN 'Benign traffic only'
            WHEN attack_rows = all_rows THEN 'Attack traffic only' ELSE 'Another label category' END AS traffic_mix
FROM counted
