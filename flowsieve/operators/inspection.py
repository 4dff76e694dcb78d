"""Quick inspection of raw flow records: files, labels, bad cells, duplicates.

Every operator takes the raw flow DataFrame (one row per delivered record,
``source_file`` naming the export file) and returns a small report table.
They are single-pass aggregations: per-row work is a projection, the
grouping keys are the file (and label), so partial aggregation happens
before the shuffle and a hot file or label costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions import expressions as X
from flowsieve.functions.columns import flow_stat_columns, is_float_type


def _fail_unless(df: DataFrame, ok, message: str) -> DataFrame:
    """Keep rows as they are, but fail the job at run time when ``ok`` is false."""
    return df.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(F.lit(message))))


def flow_file_catalog(flows: DataFrame) -> DataFrame:
    """One row per export file: family and split parsed from the name, whether
    the name follows <family>-<training|testing>.parquet, and its rows.

    Fails at run time when no file is a training file or none a testing file.
    """
    per_file = flows.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    out = per_file.select(
        "source_file",
        X.file_family("source_file").alias("family"),
        X.file_split("source_file").alias("split"),
        X.file_stem("source_file").rlike(X.FILE_NAME_PATTERN).alias("name_ok"),
        F.col("rows").cast("bigint").alias("rows"),
    )
    everything = Window.partitionBy()
    out = (out
           .withColumn("_has_train", F.max((F.col("split") == "training").cast("int")).over(everything))
           .withColumn("_has_test", F.max((F.col("split") == "testing").cast("int")).over(everything)))
    out = _fail_unless(out, (F.col("_has_train") == 1) & (F.col("_has_test") == 1),
                       "flow_file_catalog: a split (training or testing) has no file")
    return out.drop("_has_train", "_has_test")


def label_counts_by_file(flows: DataFrame) -> DataFrame:
    """Rows per (file, exact label), with the file total and the label's rank in the file."""
    pairs = flows.groupBy("source_file", "label").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    by_file = Window.partitionBy("source_file")
    order = Window.partitionBy("source_file").orderBy(F.desc("rows"), F.asc_nulls_last("label"))
    return pairs.select(
        "source_file", "label", "rows",
        F.sum("rows").over(by_file).cast("bigint").alias("file_rows"),
        F.row_number().over(order).alias("rank_in_file"),
    )


def _cell_class_counts(df: DataFrame, columns: list[str]) -> dict[str, F.Column]:
    """Per-row counts of +Inf, -Inf, NaN and null cells over ``columns``.

    Integer columns can only be null, so only floating columns get the
    Inf / NaN tests. Written as SQL text (one parse for all columns)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    floats = [X.ident(c) for c in columns if is_float_type(types[c])]
    return {
        "pos_inf": F.expr(X.sql_sum_of([f"CAST(coalesce({c} = double('inf'), false) AS INT)" for c in floats])),
        "neg_inf": F.expr(X.sql_sum_of([f"CAST(coalesce({c} = double('-inf'), false) AS INT)" for c in floats])),
        "nan": F.expr(X.sql_sum_of([f"CAST(coalesce(isnan({c}), false) AS INT)" for c in floats])),
        "null": F.expr(X.sql_sum_of([f"CAST(({X.ident(c)} IS NULL) AS INT)" for c in columns])),
    }


def count_infinite_cells(flows: DataFrame) -> DataFrame:
    """Per file: rows and the +Inf, -Inf, NaN and null cells over the flow statistics."""
    cells = _cell_class_counts(flows, flow_stat_columns(flows))
    return flows.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum(cells["pos_inf"]).cast("bigint").alias("pos_inf_cells"),
        F.sum(cells["neg_inf"]).cast("bigint").alias("neg_inf_cells"),
        F.sum(cells["nan"]).cast("bigint").alias("nan_cells"),
        F.sum(cells["null"]).cast("bigint").alias("null_cells"),
    )


def count_duplicate_rows(flows: DataFrame) -> DataFrame:
    """Per file: rows, distinct rows over every column, and the difference.

    Grouping on all columns treats two nulls and two NaN as equal, as wanted.
    ``source_file`` is itself a column, so equal rows always share a file.
    """
    distinct = flows.groupBy(*flows.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (distinct.groupBy("source_file")
            .agg(F.sum("_n").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
            .withColumn("duplicate_rows", (F.col("rows") - F.col("distinct_rows")).cast("bigint")))


def inspect_flow_files(flows: DataFrame) -> DataFrame:
    """Per file: rows, column count, distinct labels (and their sorted list),
    infinite cells over the flow statistics, and duplicate rows."""
    cells = _cell_class_counts(flows, flow_stat_columns(flows))
    summary = flows.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("label").cast("bigint").alias("distinct_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ", ").alias("labels"),
        F.sum(cells["pos_inf"] + cells["neg_inf"]).cast("bigint").alias("inf_cells"),
    ).withColumn("columns", F.lit(len(flows.columns)).cast("int"))
    dups = count_duplicate_rows(flows).select("source_file", "duplicate_rows")
    return (summary.join(dups, "source_file", "left")
            .select("source_file", "rows", "columns", "distinct_labels", "labels",
                    "inf_cells", "duplicate_rows"))


def classify_labels(flows: DataFrame) -> DataFrame:
    """One row per exact label text: rows, percent of all rows, traffic category."""
    counts = flows.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(
        "label", "rows",
        F.round(F.col("rows") / total * 100.0, 6).alias("percent"),
        X.label_category("label").alias("category"),
    )


def traffic_mix(categories) -> F.Column:
    """Describe a file from the sorted set of its label categories."""
    def has(c):
        return F.array_contains(categories, c)

    return (F.when(has("another_label"), F.lit("Another label category"))
            .when(has("benign_traffic") & has("ddos_traffic"), F.lit("Both Benign and attack traffic"))
            .when(has("benign_traffic"), F.lit("Benign traffic only"))
            .when(has("ddos_traffic"), F.lit("Attack traffic only"))
            .otherwise(F.lit("Another label category")))


def label_distribution_by_file(flows: DataFrame) -> DataFrame:
    """Per (file, label as written, null shown as '<NA>'): split, rows, percent
    of the file, category, the file's sorted categories and its traffic mix."""
    pairs = (flows.groupBy("source_file", "label")
             .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
             .withColumn("category", X.label_category("label")))
    by_file = Window.partitionBy("source_file")
    cats = F.array_sort(F.collect_set("category").over(by_file))
    return (pairs
            .withColumn("_cats", cats)
            .select(
                "source_file",
                F.coalesce(F.col("label"), F.lit("<NA>")).alias("label"),
                X.file_split("source_file").alias("split"),
                "rows",
                F.round(F.col("rows") / F.sum("rows").over(by_file) * 100.0, 6).alias("percent_of_file"),
                "category",
                F.array_join("_cats", "; ").alias("file_categories"),
                traffic_mix(F.col("_cats")).alias("traffic_mix"),
            ))


def label_file_mapping(flows: DataFrame) -> DataFrame:
    """Rows per (file, label as written, null shown as '<NA>'), with the file's
    split; 'unknown' for names that break the naming rule."""
    return (flows.groupBy("source_file", F.coalesce("label", F.lit("<NA>")).alias("label"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("source_file", F.coalesce(X.file_split("source_file"), F.lit("unknown")).alias("split"), "label", "rows"))


def traffic_mix_by_file(flows: DataFrame) -> DataFrame:
    """Per file: benign, attack and other rows, and what that makes of the file."""
    kinds = {"benign_rows": "benign_traffic", "attack_rows": "ddos_traffic", "other_rows": "another_label"}
    category = X.label_category("label")
    counts = flows.groupBy("source_file").agg(*[X.count_if(category == kind).alias(name) for name, kind in kinds.items()])
    benign, attack, other = (F.col(name) > 0 for name in kinds)
    mix = (F.when(benign & attack, "Both Benign and attack traffic").when(other, "Another label category")
           .when(benign, "Benign traffic only").otherwise("Attack traffic only"))
    return counts.withColumn("traffic_mix", mix)
