-- Rows per (file, exact label), file total, rank within the file.
WITH pairs AS (SELECT source_file, label, count(*) AS rows FROM flows GROUP BY source_file, label)
SELECT source_file, label, rows,
       sum(rows) OVER (PARTITION BY source_file) AS file_rows,
       row_number() OVER (PARTITION BY source_file ORDER BY rows DESC, label ASC NULLS LAST) AS rank_in_file
FROM pairs
