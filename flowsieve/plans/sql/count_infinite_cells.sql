-- +Inf, -Inf, NaN and null cells of the 77 flow statistics per file.
WITH stats AS (
    SELECT source_file,
           COLUMNS(* EXCLUDE (flow_uid, source_file, flow_id, source_ip, source_port, destination_ip,
                              destination_port, "timestamp", label))::DOUBLE
    FROM flows
),
long AS (
    FROM stats UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS(* EXCLUDE (source_file))))
),
cells AS (
    SELECT source_file,
           count(*) FILTER (WHERE v = 'inf'::DOUBLE) AS pos_inf_cells,
           count(*) FILTER (WHERE v = '-inf'::DOUBLE) AS neg_inf_cells,
           count(*) FILTER (WHERE isnan(v)) AS nan_cells,
           count(*) FILTER (WHERE v IS NULL) AS null_cells
    FROM long GROUP BY source_file
)
SELECT f.source_file, f.rows, c.pos_inf_cells, c.neg_inf_cells, c.nan_cells, c.null_cells
FROM (SELECT source_file, count(*) AS rows FROM flows GROUP BY source_file) f
JOIN cells c USING (source_file)
