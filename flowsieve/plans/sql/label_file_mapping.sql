-- Rows per file and label of flows and flows_lab, with the split that the file's name tells.
WITH both_tables AS (SELECT source_file, label FROM flows UNION ALL SELECT source_file, label FROM flows_lab)
SELECT source_file, coalesce(label, '<NA>') AS label, count(*) AS rows,
       coalesce(nullif(lower(regexp_extract(regexp_replace(source_file, '(?i)\.parquet$', ''), '^(.+)-((?i:training|testing))$', 2)), ''), 'unknown') AS split
FROM both_tables GROUP BY ALL
