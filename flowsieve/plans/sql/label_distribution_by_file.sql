-- Per (file, label): split, rows, percent of file, category, file categories, traffic mix.
WITH pairs AS (SELECT source_file, label, count(*) AS rows FROM flows GROUP BY source_file, label),
clean AS (
    SELECT *, lower(regexp_replace(label, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS c,
           regexp_replace(source_file, '(?i)\.parquet$', '') AS stem
    FROM pairs
),
cat AS (
    SELECT *, CASE WHEN c IS NULL THEN 'another_label'
            WHEN c = 'benign' THEN 'benign_traffic'
            WHEN c IN ('dns', 'drdos_dns', 'ldap', 'drdos_ldap', 'mssql', 'drdos_mssql', 'netbios',
                       'drdos_netbios', 'ntp', 'drdos_ntp', 'portmap', 'drdos_portmap', 'snmp', 'drdos_snmp',
                       'syn', 'tftp', 'udp', 'drdos_udp', 'udplag', 'udp-lag', 'webddos')
                 OR contains(c, 'ddos') OR starts_with(c, 'drdos') THEN 'ddos_traffic'
            ELSE 'another_label' END AS category
    FROM clean
),
files AS (SELECT source_file, list_sort(list_distinct(list(category))) AS cats FROM cat GROUP BY source_file)
SELECT source_file, coalesce(label, '<NA>') AS label,
       CASE WHEN regexp_matches(stem, '^(.+)-((?i:training|testing))$')
            THEN lower(regexp_extract(stem, '^(.+)-((?i:training|testing))$', 2)) END AS split,
       rows, round(rows / sum(rows) OVER (PARTITION BY source_file) * 100.0, 6) AS percent_of_file,
       category, array_to_string(cats, '; ') AS file_categories,
       CASE WHEN list_contains(cats, 'another_label') THEN 'Another label category'
            WHEN list_contains(cats, 'benign_traffic') AND list_contains(cats, 'ddos_traffic')
                 THEN 'Both Benign and attack traffic'
            WHEN list_contains(cats, 'benign_traffic') THEN 'Benign traffic only'
            WHEN list_contains(cats, 'ddos_traffic') THEN 'Attack traffic only'
            ELSE 'Another label category' END AS traffic_mix
FROM cat JOIN files USING (source_file)
