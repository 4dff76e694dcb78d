-- Rows equal to another row in every column, per file.
WITH groups AS (SELECT *, count(*) AS n FROM flows GROUP BY ALL)
SELECT source_file, sum(n)::BIGINT AS rows, count(*) AS distinct_rows, (sum(n) - count(*))::BIGINT AS duplicate_rows
FROM groups GROUP BY source_file
