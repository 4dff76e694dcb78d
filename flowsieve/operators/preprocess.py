"""Preprocessing: split labelling, bad-cell counts, training medians, imputation.

The cleaned table keeps ``flow_uid``, ``split``, the 65 model features as
double (non-finite values replaced by the training median of the feature),
the raw ``label`` and the binary target ``Label_binary``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions import expressions as X
from flowsieve.functions.columns import LABEL_COLUMN, REQUIRED_FEATURES, TARGET_COLUMN
from flowsieve.operators.metrics import exact_medians

# Relative rank error of the one-pass approximate medians (percentile_approx
# accuracy 10,000 gives 1e-4, ten times inside the 1e-3 the job promises).
APPROX_MEDIAN_ACCURACY = 10_000


def with_split_and_target(flows: DataFrame) -> DataFrame:
    """Add ``split`` (from the file name) and ``Label_binary`` (from the label)."""
    return (flows.withColumn("split", X.file_split("source_file"))
            .withColumn(TARGET_COLUMN, X.label_binary(LABEL_COLUMN)))


def check_required_features(features: list[str]) -> None:
    missing = [c for c in REQUIRED_FEATURES if c not in features]
    if missing:
        raise ValueError(f"required feature columns missing: {missing}")


def feature_long(df: DataFrame, features: list[str], keys: list[str] | None = None) -> DataFrame:
    """Unpivot features to (keys..., position, column, value), non-finite as null."""
    return X.finite_cells(df, features, keys)


def training_medians(train: DataFrame, features: list[str]) -> DataFrame:
    """Exact median of each feature's finite training values (mean of the two
    middle values for an even count, 0.0 when there is none) and the count.

    Values are counted per (feature, distinct value) on the map side, and
    the middle ranks are found from running counts split over value ranges
    (:func:`flowsieve.operators.metrics.exact_medians`), so no task holds all
    values of a feature. :func:`approx_training_medians` is the one-pass
    alternative with bounded memory.
    """
    long = feature_long(train, features)
    medians = exact_medians(long, ["position"], "value")
    named = train.sparkSession.createDataFrame(list(enumerate(features, start=1)), "position int, feature string")
    return named.join(medians, "position", "left").select(
        "position", "feature", F.coalesce("median", F.lit(0.0)).alias("median"),
        F.coalesce("finite_values", F.lit(0)).cast("bigint").alias("finite_values"))


def approx_training_medians(train: DataFrame, features: list[str],
                            accuracy: int = APPROX_MEDIAN_ACCURACY) -> DataFrame:
    """One-pass medians from mergeable quantile sketches (``percentile_approx``):
    each is an observed finite value whose rank is within n/accuracy of the
    middle rank; 0.0 when a feature has no finite value. Memory per feature
    is bounded by the sketch size, not by the number of distinct values."""
    long = feature_long(train, features)
    return (long.groupBy("position", "column")
            .agg(F.percentile_approx("value", 0.5, accuracy).alias("_m"),
                 F.count("value").cast("bigint").alias("finite_values"))
            .select(F.col("position").cast("int").alias("position"), F.col("column").alias("feature"),
                    F.coalesce(F.col("_m"), F.lit(0.0)).alias("median"), "finite_values"))


def impute_clean(df: DataFrame, features: list[str], medians: dict[str, float],
                 keep: list[str] | None = None) -> DataFrame:
    """Replace non-finite feature values by the given medians and cast to double.

    ``medians`` is a small dict (one number per feature) fitted on training
    rows; it becomes literals in one projection, so applying it is a
    narrow, code-generated map over the rows.
    """
    keep = keep or []
    exprs = [X.ident(c) for c in keep]
    for c in features:
        m = repr(float(medians[c]))
        exprs.append(f"coalesce({X.sql_finite_or_null(c)}, CAST({m} AS DOUBLE)) AS {X.ident(c)}")
    return df.selectExpr(*exprs)


def bad_cell_counts(df: DataFrame, features: list[str], group_cols: list[str]) -> DataFrame:
    """Per group: rows, missing (null or NaN), +Inf and -Inf cells over features."""
    cells = df.selectExpr(*[X.ident(c) for c in group_cols],
                          f"posexplode(array({', '.join(f'CAST({X.ident(c)} AS DOUBLE)' for c in features)})) AS (_index, _value)")
    value = F.col("_value")
    return cells.groupBy(*group_cols).agg(
        X.count_if(F.col("_index") == 0).alias("rows"),
        X.count_if(value.isNull() | F.isnan(value)).alias("nan_cells"),
        X.count_if(value == float("inf")).alias("pos_inf_cells"),
        X.count_if(value == float("-inf")).alias("neg_inf_cells"),
    )


def label_distribution_by_split(df: DataFrame) -> DataFrame:
    """Per (split, exact label): binary target, rows, percent of the split."""
    counts = df.groupBy("split", LABEL_COLUMN).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return counts.select(
        "split", LABEL_COLUMN, X.label_binary(LABEL_COLUMN).alias(TARGET_COLUMN), "rows",
        F.round(F.col("rows") / F.sum("rows").over(Window.partitionBy("split")) * 100.0, 6)
        .alias("percent_of_split"),
    )


def class_counts_by_split(df: DataFrame) -> DataFrame:
    """Rows per (split, binary target) and the share of the split."""
    counts = df.groupBy("split", TARGET_COLUMN).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return counts.withColumn(
        "share", F.col("rows") / F.sum("rows").over(Window.partitionBy("split")))


def validate_model_frame(df: DataFrame, features: list[str]) -> None:
    """Check a cleaned frame before modelling: label and target present, all
    features present in order, target in {0, 1}, every feature value finite.
    One aggregate; raises ValueError naming the problem."""
    cols = df.columns
    for c in (LABEL_COLUMN, TARGET_COLUMN):
        if c not in cols:
            raise ValueError(f"missing column {c}")
    missing = [c for c in features if c not in cols]
    if missing:
        raise ValueError(f"missing feature columns: {missing}")
    present = [c for c in cols if c in set(features)]
    if present != list(features):
        raise ValueError("feature columns are not in the expected order")
    bad = X.sql_sum_of([f"CAST(({X.sql_finite_or_null(c)}) IS NULL AS INT)" for c in features])
    row = df.agg(
        F.sum(F.expr(bad)).alias("bad"),
        F.count(F.when(~F.col(TARGET_COLUMN).isin(0, 1) | F.col(TARGET_COLUMN).isNull(), 1)).alias("bad_target"),
    ).first()
    if (row["bad"] or 0) > 0:
        raise ValueError(f"{row['bad']} non-finite feature cells")
    if (row["bad_target"] or 0) > 0:
        raise ValueError(f"{row['bad_target']} target values outside {{0, 1}}")
