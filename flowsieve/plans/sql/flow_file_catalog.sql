-- Export files: family and split from <family>-<training|testing>.parquet, rows per file.
WITH files AS (
    SELECT source_file, count(*) AS rows,
           regexp_replace(source_file, '(?i)\.parquet$', '') AS stem
    FROM flows GROUP BY source_file
)
SELECT source_file,
       CASE WHEN regexp_matches(stem, '^(.+)-((?i:training|testing))$')
            THEN regexp_extract(stem, '^(.+)-((?i:training|testing))$', 1) END AS family,
       CASE WHEN regexp_matches(stem, '^(.+)-((?i:training|testing))$')
            THEN lower(regexp_extract(stem, '^(.+)-((?i:training|testing))$', 2)) END AS split,
       regexp_matches(stem, '^(.+)-((?i:training|testing))$') AS name_ok,
       rows
FROM files
