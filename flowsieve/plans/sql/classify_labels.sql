-- Traffic category and share of every raw label text.
WITH counts AS (SELECT label, count(*) AS rows FROM flows GROUP BY label),
clean AS (
    SELECT label, rows,
           lower(regexp_replace(label, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS c
    FROM counts
)
SELECT label, rows, round(rows / sum(rows) OVER () * 100.0, 6) AS percent,
       CASE WHEN c IS NULL THEN 'another_label'
            WHEN c = 'benign' THEN 'benign_traffic'
            WHEN c IN ('dns', 'drdos_dns', 'ldap', 'drdos_ldap', 'mssql', 'drdos_mssql', 'netbios',
                       'drdos_netbios', 'ntp', 'drdos_ntp', 'portmap', 'drdos_portmap', 'snmp', 'drdos_snmp',
                       'syn', 'tftp', 'udp', 'drdos_udp', 'udplag', 'udp-lag', 'webddos')
                 OR contains(c, 'ddos') OR starts_with(c, 'drdos') THEN 'ddos_traffic'
            ELSE 'another_label' END AS category
FROM clean
