"""Audit jobs over the raw flow deliveries.

Each job takes ``(spark, root)`` where ``root`` is the folder holding the
flow store tables, and returns its report as a DataFrame.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.columns import flow_stat_columns, is_numeric_type
from flowsieve.operators import audit, inspection
from flowsieve.session import root_path
from flowsieve.sources.reports import write_table
from flowsieve.sources.tables import TableStore


def flow_file_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Export files behind the flow records, their family, split and rows."""
    return inspection.flow_file_catalog(TableStore(spark, root).flows())


def label_counts_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Rows per export file and exact label, most frequent first."""
    return inspection.label_counts_by_file(TableStore(spark, root).flows())


def count_infinite_cells(spark: SparkSession, root: str) -> DataFrame:
    """+Inf, -Inf, NaN and null cells of the flow statistics per export file."""
    return inspection.count_infinite_cells(TableStore(spark, root).flows())


def count_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows repeating an earlier row in every column, per export file."""
    return inspection.count_duplicate_rows(TableStore(spark, root).flows())


def inspect_flow_files(spark: SparkSession, root: str) -> DataFrame:
    """Quick per-file inspection: rows, columns, labels, infinite cells, duplicates."""
    return inspection.inspect_flow_files(TableStore(spark, root).flows())


def classify_labels(spark: SparkSession, root: str) -> DataFrame:
    """Traffic category and row share of every raw label text."""
    return inspection.classify_labels(TableStore(spark, root).flows())


def label_distribution_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Label shares, categories and traffic mix per export file."""
    return inspection.label_distribution_by_file(TableStore(spark, root).flows())


def detect_label_column(spark: SparkSession, root: str) -> DataFrame:
    """The label column of each flow delivery table by the naming rule."""
    store = TableStore(spark, root)
    catalog = audit.column_catalog(spark, {"flows": store.flows(), "flows_late": store.flows_late()})
    return audit.detect_label_column(catalog)


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing, extra and retyped columns of the late delivery against the flow store."""
    store = TableStore(spark, root)
    return audit.schema_drift(store.flows(), store.flows_late())


def feature_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    """Feature group, model-feature flag and leakage flags of every flow column."""
    return audit.feature_taxonomy(spark, TableStore(spark, root).flows())


def constant_features_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Finite distinct count, range and variance per export file and statistic."""
    return audit.constant_features_by_file(TableStore(spark, root).flows())


def unusable_feature_columns(spark: SparkSession, root: str) -> DataFrame:
    """Statistics with fewer than two finite values or zero variance."""
    return audit.unusable_feature_columns(TableStore(spark, root).flows())


def feature_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise-complete Pearson matrix of the usable flow statistics."""
    return audit.feature_correlation_matrix(TableStore(spark, root).flows())


def high_correlation_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of flow statistics with |r| >= 0.95 and their feature groups."""
    return audit.high_correlation_pairs(spark, TableStore(spark, root).flows())


def correlation_row_sample(spark: SparkSession, root: str, n: int = 50_000, seed: int = 42) -> DataFrame:
    """Rows available and drawn per export file for an exact-size seeded sample."""
    flows = TableStore(spark, root).flows()
    _, report = audit.correlation_row_sample(flows, n=n, seed=seed, place=[F.col("_metadata.file_name"), F.col("_metadata.row_index")])
    return report


def _labels_of_all_files(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, root)
    return store.flows().select("source_file", "label").unionByName(store.flows_lab().select("source_file", "label"))


def label_file_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Raw labels of each export file, lab replays included, with the file's split and row counts."""
    return inspection.label_file_mapping(_labels_of_all_files(spark, root))


def traffic_mix_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Whether each export file, lab replays included, holds benign traffic, attacks, both or other labels."""
    return inspection.traffic_mix_by_file(_labels_of_all_files(spark, root))


def near_constant_features(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of each export file, lab replays included, that vary too little to inform a model."""
    store = TableStore(spark, root)
    return audit.near_constant_features([store.flows(), store.flows_lab()])


def schema_status(spark: SparkSession, root: str) -> DataFrame:
    """Whether the columns of the late and the lab delivery fit the flow store."""
    store = TableStore(spark, root)
    return audit.schema_status(store.flows(), {"flows_late": store.flows_late(), "flows_lab": store.flows_lab()})


def dataset_characterization(files: DataFrame, label_summary: DataFrame, constants: DataFrame,
                             pairs: DataFrame, taxonomy: DataFrame, n_stats: int) -> DataFrame:
    """Headline numbers of the audit as (metric, value-as-text) rows.

    All inputs are report tables (one row per file, per label, per file x
    column, per pair, per column), so this is a handful of tiny aggregates.
    ``n_stats`` is the number of numeric flow statistics (from the schema).
    """
    labels = label_summary.where(F.col("label").isNotNull())
    lab = labels.agg(
        F.count(F.lit(1)).alias("unique_label_count"),
        F.coalesce(F.sum(F.when(F.col("label") == "Benign", F.col("rows"))), F.lit(0)).alias("benign"),
        F.min_by("label", F.struct(-F.col("rows"), F.col("label"))).alias("majority_class"),
        F.min_by("label", F.struct(F.col("rows"), F.col("label"))).alias("minority_class"),
        F.max("rows").alias("_maj"), F.min("rows").alias("_min"),
    )
    totals = label_summary.agg(F.sum("rows").alias("total_flow_rows"))
    nfiles = files.agg(F.count(F.lit(1)).alias("files"))
    glob = (constants.where("is_globally_constant").select("column").distinct()
            .agg(F.count(F.lit(1)).alias("global_constants")))
    near = constants.agg(F.count(F.when(F.col("is_near_constant"), F.lit(1))).alias("near_constants"))
    npairs = pairs.agg(F.count(F.lit(1)).alias("pairs"))
    tax = taxonomy.agg(
        F.count(F.col("leakage_rule")).alias("leak"),
        F.count(F.when(F.col("leakage_rule").isNotNull() & F.col("allowlisted"), F.lit(1))).alias("leak_ok"),
        F.count_distinct("group").alias("groups"),
        F.count(F.lit(1)).alias("columns"),
    )
    one = (totals.crossJoin(nfiles).crossJoin(lab).crossJoin(glob).crossJoin(near)
           .crossJoin(npairs).crossJoin(tax))
    metrics = [
        ("parquet_file_count", F.col("files")),
        ("total_flow_rows", F.col("total_flow_rows")),
        ("raw_columns_including_label", F.col("columns")),
        ("numeric_model_feature_count", F.lit(n_stats)),
        ("variable_numeric_features_after_global_constants", F.lit(n_stats) - F.col("global_constants")),
        ("unique_label_count", F.col("unique_label_count")),
        ("benign_row_count", F.col("benign")),
        ("attack_row_count", F.col("total_flow_rows") - F.col("benign")),
        ("majority_class", F.col("majority_class")),
        ("minority_class", F.col("minority_class")),
        ("class_imbalance_ratio",
         F.when(F.col("_min") > 0, F.round(F.col("_maj") / F.col("_min"), 6))),
        ("globally_constant_feature_count", F.col("global_constants")),
        ("near_constant_count", F.col("near_constants")),
        ("high_correlation_pair_count", F.col("pairs")),
        ("leakage_keyword_matches", F.col("leak")),
        ("leakage_false_positives_allowlisted", F.col("leak_ok")),
        ("leakage_candidates_requiring_review", F.col("leak") - F.col("leak_ok")),
        ("feature_taxonomy_group_count", F.col("groups")),
    ]
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), v.cast("string").alias("value")) for m, v in metrics])))


def audit_flow_dataset(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """End-to-end audit of the raw flow deliveries.

    Writes every audit table (per-file summary, column summary, schema
    comparison, label distribution / summary / file mapping, constants,
    near-constants, taxonomy, leakage, high-correlation pairs) under
    ``report_dir`` (default: a new folder in the shared checkpoint location),
    then builds the characterization from the written tables, so no scan of
    the flow rows is repeated for the summary.
    """
    store = TableStore(spark, root)
    flows = store.flows()
    late = store.flows_late()
    report_dir = report_dir or root_path(spark, root, f"audit_reports/{uuid.uuid4().hex}")

    def put(name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(report_dir, name)
        write_table(df, path)
        return spark.read.parquet(path)

    put("per_file_summary", inspection.inspect_flow_files(flows))
    put("column_summary", audit.column_catalog(spark, {"flows": flows, "flows_late": late}))
    put("schema_comparison", audit.schema_drift(flows, late))
    dist = put("label_distribution", inspection.label_distribution_by_file(flows))
    label_summary = put("label_summary", inspection.classify_labels(flows))
    put("label_file_mapping", dist.select("source_file", "split", "label", "rows"))
    constants = put("constant_features", audit.constant_features_by_file(flows))
    put("near_constant_features", constants.where("is_near_constant"))
    taxonomy = put("feature_taxonomy", audit.feature_taxonomy(spark, flows))
    put("leakage_columns", taxonomy.where(F.col("leakage_rule").isNotNull()))
    pairs = put("high_correlation_pairs", audit.high_correlation_pairs(spark, flows))
    files = dist.select("source_file").distinct()
    n_stats = sum(1 for f in flows.schema.fields
                  if f.name in set(flow_stat_columns(flows)) and is_numeric_type(f.dataType))
    return dataset_characterization(files, label_summary, constants, pairs, taxonomy, n_stats)
