"""Preprocessing jobs over the flow store (flows plus the late delivery).

The flow store is flows and flows_late together, a flow_uid once, integer
widths widened. Training statistics (medians) are fitted on training rows
only and stored; the cleaned table is written once, partitioned by split,
and later jobs read it instead of recomputing the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsieve.functions import expressions as X
from flowsieve.functions.columns import (
    LABEL_COLUMN, REMOVED_CONSTANT_FEATURES, TARGET_COLUMN, flow_stat_columns, model_features,
)
from flowsieve.operators import folds as fold_ops
from flowsieve.operators import preprocess as P
from flowsieve.session import artifact_path, prepare_wide_rows, table_ready
from flowsieve.sources.reports import write_table
from flowsieve.sources.tables import TableStore

FOLDS_K = 5
FOLDS_SEED = 42


def feature_list(spark: SparkSession, root: str) -> list[str]:
    """The 65 model features in table order (from the flow schema). Jobs that use them all are about to read wide rows."""
    prepare_wide_rows(spark)
    features = model_features(TableStore(spark, root).flows())
    P.check_required_features(features)
    return features


def store_rows(spark: SparkSession, root: str, columns: list[str], split: str | None = None) -> DataFrame:
    """Distinct flows, of one split if it is given, with ``columns`` plus split and Label_binary."""
    store = TableStore(spark, root)
    need = list(dict.fromkeys(["source_file", LABEL_COLUMN] + columns))
    return P.with_split_and_target(store.merged_flows(need, split))


def training_medians(spark: SparkSession, root: str) -> DataFrame:
    """Exact median of each model feature over finite training values."""
    features = feature_list(spark, root)
    train = store_rows(spark, root, features, "training")
    return P.training_medians(train, features)


def approx_training_medians(spark: SparkSession, root: str) -> DataFrame:
    """One-pass approximate training medians (rank error well under 0.1%)."""
    features = feature_list(spark, root)
    train = store_rows(spark, root, features, "training")
    return P.approx_training_medians(train, features)


def fitted_medians(spark: SparkSession, root: str, refit: bool = False) -> dict[str, float]:
    """The stored training medians (fitted and stored on first use).

    The table has one row per feature, so reading it to the driver is bounded
    by the feature count."""
    path = artifact_path(spark, root, "training_medians")
    if refit or not table_ready(spark, path):
        write_table(training_medians(spark, root), path)
    rows = spark.read.parquet(path).collect()
    return {r["feature"]: float(r["median"]) for r in rows}


def preprocess_flows(spark: SparkSession, root: str, refresh: bool = False) -> DataFrame:
    """The cleaned flow table: flow_uid, split, the model features as double
    with non-finite values replaced by the training medians, label and
    Label_binary. Written once (partitioned by split) and read back, so
    model jobs start from a short lineage."""
    path = artifact_path(spark, root, "clean_flows")
    if refresh or not table_ready(spark, path):
        features = feature_list(spark, root)
        medians = fitted_medians(spark, root, refit=refresh)
        rows = store_rows(spark, root, features).where(F.col("split").isNotNull())
        clean = P.impute_clean(rows, features, medians,
                               keep=["flow_uid", "split", LABEL_COLUMN, TARGET_COLUMN])
        clean = clean.select("flow_uid", "split", *features, LABEL_COLUMN, TARGET_COLUMN)
        write_table(clean, path, partition_by=["split"])
    df = spark.read.parquet(path)
    features = feature_list(spark, root)
    return df.select("flow_uid", "split", *features, LABEL_COLUMN, TARGET_COLUMN)


def missing_inf_by_split(spark: SparkSession, root: str) -> DataFrame:
    """Missing, +Inf and -Inf cells of the model features per split, before
    (raw values) and after cleaning."""
    features = feature_list(spark, root)
    raw = store_rows(spark, root, features).where(F.col("split").isNotNull())
    before = P.bad_cell_counts(raw, features, ["split"]).withColumn("stage", F.lit("before"))
    after = P.bad_cell_counts(preprocess_flows(spark, root), features, ["split"]) \
        .withColumn("stage", F.lit("after"))
    cols = ["split", "stage", "rows", "nan_cells", "pos_inf_cells", "neg_inf_cells"]
    return before.select(*cols).unionByName(after.select(*cols))


def label_distribution_by_split(spark: SparkSession, root: str) -> DataFrame:
    """Rows and percent of the split per exact label, with the binary target."""
    return P.label_distribution_by_split(store_rows(spark, root, []))


def class_counts_by_split(spark: SparkSession, root: str) -> DataFrame:
    """Rows per binary target value in each split and their share."""
    return P.class_counts_by_split(store_rows(spark, root, []).where(F.col("split").isNotNull()))


def preprocessing_summary(spark: SparkSession, root: str) -> DataFrame:
    """A preprocessing run as (metric, value-as-text) rows."""
    store = TableStore(spark, root)
    flows = store.flows()
    features = feature_list(spark, root)
    files = (flows.select("source_file").unionByName(store.flows_late().select("source_file"))
             .agg(F.count_distinct("source_file").alias("files")))
    splits = (store_rows(spark, root, []).groupBy()
              .agg(X.count_if(F.col("split") == "training").alias("train"),
                   X.count_if(F.col("split") == "testing").alias("test")))
    n_cols = len(flows.columns)
    removed = [c for c in REMOVED_CONSTANT_FEATURES if c in set(flow_stat_columns(flows))]
    fixed = [
        ("original_column_count", str(n_cols)),
        ("original_feature_count_excluding_target", str(n_cols - 1)),
        ("removed_constant_feature_count", str(len(removed))),
        ("final_feature_count", str(len(features))),
        ("protocol_retained", str("protocol" in features).lower()),
        ("correlated_pairs_removed", "false"),
        ("scaling_applied", "false"),
        ("target_column", LABEL_COLUMN),
        ("encoded_target_column", TARGET_COLUMN),
    ]
    one = files.crossJoin(splits)
    entries = [("input_file_count", F.col("files").cast("string")),
               ("training_rows", F.col("train").cast("string")),
               ("testing_rows", F.col("test").cast("string"))]
    entries += [(m, F.lit(v)) for m, v in fixed]
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), v.alias("value")) for m, v in entries])))


def top_destinations(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k destination addresses receiving the most distinct flows, with
    distinct sources and attack share. Partial aggregation absorbs a hot
    destination; the top-k is a bounded ordered take."""
    rows = store_rows(spark, root, ["destination_ip", "source_ip"])
    per_dest = rows.groupBy("destination_ip").agg(
        F.count(F.lit(1)).cast("bigint").alias("flows"),
        F.count_distinct("source_ip").cast("bigint").alias("distinct_sources"),
        F.avg(F.col(TARGET_COLUMN).cast("double")).alias("attack_share"),
    )
    top = per_dest.orderBy(F.desc("flows"), F.asc_nulls_last("destination_ip")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("flows"), F.asc_nulls_last("destination_ip")))
        .alias("rank"),
        "destination_ip", "flows", "distinct_sources", "attack_share")


def stratified_folds(spark: SparkSession, root: str, k: int = FOLDS_K, seed: int = FOLDS_SEED,
                     refresh: bool = False) -> DataFrame:
    """Five stratified, shuffled folds over the distinct training flows.

    The fold table and its fingerprint are stored; later cross-validation
    reads them back and refuses folds whose fingerprint no longer matches."""
    path = artifact_path(spark, root, f"folds_k{k}_s{seed}")
    fp_path = path + "_fingerprint"
    if refresh or not table_ready(spark, path):
        train = store_rows(spark, root, [], "training")
        folds = fold_ops.assign_folds(train, "flow_uid", TARGET_COLUMN, k=k, seed=seed)
        write_table(folds, path)
        write_table(fold_ops.fold_fingerprint(spark.read.parquet(path)), fp_path)
    return spark.read.parquet(path).select(
        "flow_uid", F.col(TARGET_COLUMN).cast("tinyint").alias(TARGET_COLUMN), "fold")


def verified_folds(spark: SparkSession, root: str, k: int = FOLDS_K, seed: int = FOLDS_SEED) -> DataFrame:
    """The stored folds after checking them against the stored fingerprint."""
    folds = stratified_folds(spark, root, k=k, seed=seed)
    stored = spark.read.parquet(artifact_path(spark, root, f"folds_k{k}_s{seed}") + "_fingerprint")
    if not fold_ops.same_fingerprint(fold_ops.fold_fingerprint(folds), stored):
        raise RuntimeError("stored folds do not match their fingerprint; refusing to reuse them")
    return folds


def fold_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """Rows, attack rows and an order-free digest of each stored fold."""
    return fold_ops.fold_fingerprint(stratified_folds(spark, root))
