-- Per file: rows, columns, distinct labels, infinite cells, duplicate rows.
WITH stats AS (
    SELECT source_file,
           COLUMNS(* EXCLUDE (flow_uid, source_file, flow_id, source_ip, source_port, destination_ip,
                              destination_port, "timestamp", label))::DOUBLE
    FROM flows
),
long AS (UNPIVOT stats ON COLUMNS(* EXCLUDE (source_file)) INTO NAME col VALUE v),
inf AS (SELECT source_file, count(*) FILTER (WHERE isinf(v)) AS inf_cells FROM long GROUP BY source_file),
groups AS (SELECT *, count(*) AS n FROM flows GROUP BY ALL),
dups AS (SELECT source_file, (sum(n) - count(*))::BIGINT AS duplicate_rows FROM groups GROUP BY source_file),
base AS (
    SELECT source_file, count(*) AS rows, 86 AS columns, count(DISTINCT label) AS distinct_labels,
           array_to_string(list_sort(list_distinct(list(label))), ', ') AS labels
    FROM flows GROUP BY source_file
)
SELECT b.source_file, b.rows, b.columns::INTEGER AS columns, b.distinct_labels, b.labels,
       coalesce(i.inf_cells, 0) AS inf_cells, d.duplicate_rows
FROM base b LEFT JOIN inf i USING (source_file) LEFT JOIN dups d USING (source_file)
