-- Rows per split and binary target over distinct flows.
WITH store AS (SELECT * FROM (SELECT flow_uid, source_file, label, 0 AS d, row_number() OVER () AS r FROM flows UNION ALL SELECT flow_uid, source_file, label, 1, row_number() OVER () FROM flows_late) QUALIFY row_number() OVER (PARTITION BY flow_uid ORDER BY d, r) = 1),
rows AS (SELECT nullif(lower(regexp_extract(regexp_replace(source_file, '(?i)\.parquet$', ''), '^(.+)-((?i:training|testing))$', 2)), '') AS split, CASE WHEN lower(regexp_replace(label, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = 'benign' THEN 0 ELSE 1 END::TINYINT AS Label_binary FROM store)
SELECT split, Label_binary, count(*) AS rows, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM rows WHERE split IS NOT NULL GROUP BY split, Label_binary
