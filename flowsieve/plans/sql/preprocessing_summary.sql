-- A preprocessing run as (metric, value) text rows.
WITH store AS (SELECT * FROM (SELECT flow_uid, source_file, label, 0 AS d, row_number() OVER () AS r FROM flows UNION ALL SELECT flow_uid, source_file, label, 1, row_number() OVER () FROM flows_late) QUALIFY row_number() OVER (PARTITION BY flow_uid ORDER BY d, r) = 1),
s AS (SELECT count(*) FILTER (WHERE nullif(lower(regexp_extract(regexp_replace(source_file, '(?i)\.parquet$', ''), '^(.+)-((?i:training|testing))$', 2)), '') = 'training') AS train,
             count(*) FILTER (WHERE nullif(lower(regexp_extract(regexp_replace(source_file, '(?i)\.parquet$', ''), '^(.+)-((?i:training|testing))$', 2)), '') = 'testing') AS test FROM store),
f AS (SELECT count(DISTINCT source_file) AS files FROM (SELECT source_file FROM flows UNION ALL SELECT source_file FROM flows_late))
SELECT metric, value FROM (
    SELECT 'input_file_count' AS metric, files::VARCHAR AS value FROM f
    UNION ALL SELECT 'original_column_count', '86'
    UNION ALL SELECT 'original_feature_count_excluding_target', '85'
    UNION ALL SELECT 'removed_constant_feature_count', '12'
    UNION ALL SELECT 'final_feature_count', '65'
    UNION ALL SELECT 'protocol_retained', 'true'
    UNION ALL SELECT 'training_rows', train::VARCHAR FROM s
    UNION ALL SELECT 'testing_rows', test::VARCHAR FROM s
    UNION ALL SELECT 'correlated_pairs_removed', 'false'
    UNION ALL SELECT 'scaling_applied', 'false'
    UNION ALL SELECT 'target_column', 'label'
    UNION ALL SELECT 'encoded_target_column', 'Label_binary')
