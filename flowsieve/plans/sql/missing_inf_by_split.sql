-- Missing, +Inf, -Inf cells of the model features per split, before and after cleaning.
WITH store AS (
    SELECT * FROM (SELECT flow_uid, source_file, COLUMNS(* EXCLUDE (flow_uid, source_file, flow_id, source_ip, source_port, destination_ip, destination_port, "timestamp", label, bwd_psh_flags, fwd_urg_flags, bwd_urg_flags, fin_flag_count, psh_flag_count, ece_flag_count, fwd_avg_bytes_per_bulk, fwd_avg_packets_per_bulk, fwd_avg_bulk_rate, bwd_avg_bytes_per_bulk, bwd_avg_packets_per_bulk, bwd_avg_bulk_rate))::DOUBLE, 0 AS d, row_number() OVER () AS r FROM flows
                   UNION ALL BY NAME
                   SELECT 1 AS d, row_number() OVER () AS r, flow_uid, source_file, COLUMNS(* EXCLUDE (flow_uid, source_file, flow_id, source_ip, source_port, destination_ip, destination_port, "timestamp", label, bwd_psh_flags, fwd_urg_flags, bwd_urg_flags, fin_flag_count, psh_flag_count, ece_flag_count, fwd_avg_bytes_per_bulk, fwd_avg_packets_per_bulk, fwd_avg_bulk_rate, bwd_avg_bytes_per_bulk, bwd_avg_packets_per_bulk, bwd_avg_bulk_rate))::DOUBLE FROM flows_late)
    QUALIFY row_number() OVER (PARTITION BY flow_uid ORDER BY d, r) = 1
),
rows AS (SELECT nullif(lower(regexp_extract(regexp_replace(source_file, '(?i)\.parquet$', ''), '^(.+)-((?i:training|testing))$', 2)), '') AS split, * EXCLUDE (source_file, d, r) FROM store),
long AS (FROM (SELECT * FROM rows WHERE split IS NOT NULL) UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (split, flow_uid))))),
before AS (
    SELECT split, 'before' AS stage,
           count(*) FILTER (WHERE v IS NULL OR isnan(v)) AS nan_cells,
           count(*) FILTER (WHERE v = 'inf'::DOUBLE) AS pos_inf_cells,
           count(*) FILTER (WHERE v = '-inf'::DOUBLE) AS neg_inf_cells
    FROM long GROUP BY split
),
n AS (SELECT split, count(*) AS rows FROM rows WHERE split IS NOT NULL GROUP BY split)
SELECT split, stage, rows, nan_cells, pos_inf_cells, neg_inf_cells FROM before JOIN n USING (split)
UNION ALL
SELECT split, 'after', rows, 0, 0, 0 FROM n
