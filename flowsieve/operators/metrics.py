"""Binary classification metrics as aggregates over prediction rows.

Inputs are DataFrames with grouping columns (a detector, a model, a fold),
a 0/1 true label, a 0/1 decision and optionally a score. Class 1 is the
attack class. Counts are one aggregate; ROC-AUC and threshold sweeps first
collapse rows to one row per distinct score, then take prefix sums split
over score ranges.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.expressions import count_if, safe_div
from flowsieve.session import scratch_path


def confusion_counts(df: DataFrame, group_cols: list[str], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """TN, FP, FN, TP per group (zero cells kept)."""
    y, p = F.col(label), F.col(prediction)
    return df.groupBy(*group_cols).agg(
        count_if((y == 0) & (p == 0)).alias("true_negatives"),
        count_if((y == 0) & (p == 1)).alias("false_positives"),
        count_if((y == 1) & (p == 0)).alias("false_negatives"),
        count_if((y == 1) & (p == 1)).alias("true_positives"),
    )


def rates_from_counts(counts: DataFrame) -> DataFrame:
    """Add rows, accuracy, precision, recall, F1 (0 on zero denominators) and
    the false positive / negative rates (null on zero denominators)."""
    tn, fp, fn, tp = (F.col(c) for c in ("true_negatives", "false_positives",
                                         "false_negatives", "true_positives"))
    precision = safe_div(tp, tp + fp)
    recall = safe_div(tp, tp + fn)
    return (counts
            .withColumn("rows", (tn + fp + fn + tp).cast("bigint"))
            .withColumn("accuracy", safe_div(tp + tn, tn + fp + fn + tp))
            .withColumn("precision", precision)
            .withColumn("recall", recall)
            .withColumn("f1_score", safe_div(2 * tp, 2 * tp + fp + fn))
            .withColumn("false_positive_rate", safe_div(fp, fp + tn, None))
            .withColumn("false_negative_rate", safe_div(fn, fn + tp, None)))


def score_histogram(df: DataFrame, group_cols: list[str], label: str = "label",
                    score: str = "score") -> DataFrame:
    """Positives and negatives per (group, distinct score); null scores dropped."""
    return (df.where(F.col(score).isNotNull())
            .groupBy(*group_cols, score)
            .agg(count_if(F.col(label) == 1).alias("pos"), count_if(F.col(label) != 1).alias("neg")))


# Distinct scores of a group are split into this many approximate equal-count
# ranges, so that running sums over a group's scores spread over tasks.
SCORE_RANGES = 256


def _score_ranges(hist: DataFrame, group_cols: list[str], score: str, ranges: int) -> DataFrame:
    """Add ``_range`` in [0, ranges): the number of the group's approximate
    quantile boundaries below the score. Equal scores share a range."""
    fracs = [i / ranges for i in range(1, ranges)]
    bounds = hist.groupBy(*group_cols).agg(F.percentile_approx(score, fracs).alias("_bounds"))
    # One row per group: adaptive execution broadcasts it once its measured
    # size is under the broadcast threshold, and shuffles it otherwise.
    out = hist.join(bounds, group_cols).withColumn("_range", F.lit(0))
    step = ranges // 2
    while step >= 1:
        nxt = F.col("_range") + step
        out = out.withColumn("_range", F.when(F.element_at("_bounds", nxt) < F.col(score), nxt)
                             .otherwise(F.col("_range")))
        step //= 2
    return out.drop("_bounds")


def prefix_below(hist: DataFrame, group_cols: list[str], score: str, value_cols: list[str],
                 ranges: int = SCORE_RANGES) -> DataFrame:
    """For a table with one row per (group, score): ``<c>_below``, the sum of
    each value column over the group's rows with a smaller score, and
    ``<c>_total``, the group's sum.

    The running sum is taken in two levels so that no task holds a whole
    group: rows are placed in approximate equal-count score ranges; the sums
    of all lower ranges come from a small (group, range) table, and the sums
    within a range from a window over that range alone."""
    ranges = max(2, 1 << (max(ranges, 2) - 1).bit_length())
    # The histogram is read three times below; write it once as a table in
    # the shared checkpoint folder so the pass over the input runs once.
    spark = hist.sparkSession
    path = scratch_path(spark, f"histogram-{uuid.uuid4().hex}")
    hist.write.parquet(path)
    hist = spark.read.parquet(path)
    ranged = _score_ranges(hist, group_cols, score, ranges)
    per_range = ranged.groupBy(*group_cols, "_range").agg(*[F.sum(c).alias(f"_r_{c}") for c in value_cols])
    lower = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    offsets = per_range.select(
        *group_cols, "_range",
        *[F.coalesce(F.sum(f"_r_{c}").over(lower), F.lit(0)).alias(f"_o_{c}") for c in value_cols],
        *[F.sum(f"_r_{c}").over(whole).alias(f"{c}_total") for c in value_cols])
    within = (Window.partitionBy(*group_cols, "_range").orderBy(score)
              .rowsBetween(Window.unboundedPreceding, -1))
    out = ranged.join(offsets, [*group_cols, "_range"])
    return out.select(
        *hist.columns,
        *[(F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(within), F.lit(0))).alias(f"{c}_below")
          for c in value_cols],
        *[f"{c}_total" for c in value_cols])


def roc_auc(df: DataFrame, group_cols: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """Exact ROC-AUC per group: P(score of a random positive > score of a
    random negative), ties counted half; null when a class is absent.

    Rows are first reduced to one per distinct score (partial aggregation
    before the shuffle); the negatives below each score come from
    :func:`prefix_below`, which spreads a group's scores over many tasks.
    """
    hist = score_histogram(df, group_cols, label, score)
    terms = prefix_below(hist, group_cols, score, ["neg"])
    agg = terms.groupBy(*group_cols).agg(
        F.sum(F.col("pos").cast("double") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("_u"),
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    return agg.select(*group_cols, F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                                          F.col("_u") / (F.col("_p") * F.col("_n"))).alias("roc_auc"))


def threshold_sweep(df: DataFrame, group_cols: list[str], label: str = "label",
                    score: str = "score") -> DataFrame:
    """Per group and distinct score t: counts if rows with score >= t were
    called attacks, precision and recall (null on zero denominators), F1."""
    hist = score_histogram(df, group_cols, label, score)
    cum = prefix_below(hist, group_cols, score, ["pos", "neg"]).select(
        *group_cols, F.col(score).alias("threshold"),
        (F.col("pos_total") - F.col("pos_below")).alias("tp"),
        (F.col("neg_total") - F.col("neg_below")).alias("fp"),
        F.col("pos_total").alias("_p"),
    )
    precision = safe_div(F.col("tp"), F.col("tp") + F.col("fp"), None)
    recall = safe_div(F.col("tp"), F.col("_p"), None)
    return cum.select(
        *group_cols, "threshold",
        F.col("tp").cast("bigint").alias("tp"), F.col("fp").cast("bigint").alias("fp"),
        (F.col("_p") - F.col("tp")).cast("bigint").alias("fn"),
        precision.alias("precision"), recall.alias("recall"),
        F.when(F.coalesce(precision, F.lit(0.0)) + F.coalesce(recall, F.lit(0.0)) == 0, F.lit(0.0))
        .otherwise(2 * precision * recall / (precision + recall)).alias("f1_score"),
    )


def nearest_rank_quantiles(df: DataFrame, group_cols: list[str], value: str,
                           probs: dict[str, float], extra_aggs: list | None = None) -> DataFrame:
    """Exact nearest-rank quantiles per group: for each name -> p in
    ``probs``, the smallest value whose cumulative share of the group's
    non-null values reaches p; plus ``rows``, the count of those values.
    ``extra_aggs`` are further aggregates over the (value, ``n``) count
    table, such as the maximum or a count of values in some range.

    Values are counted per (group, distinct value) first (map-side
    combined), and the cumulative counts come from :func:`prefix_below`, so
    a group with most of the rows is still spread over many tasks."""
    hist = (df.where(F.col(value).isNotNull()).groupBy(*group_cols, value)
            .agg(F.count(F.lit(1)).alias("n")))
    cum = prefix_below(hist, group_cols, value, ["n"])
    share = (F.col("n_below") + F.col("n")) / F.col("n_total")
    return cum.groupBy(*group_cols).agg(
        F.sum("n").cast("bigint").alias("rows"),
        *[F.min(F.when(share >= p, F.col(value))).alias(name) for name, p in probs.items()],
        *(extra_aggs or []))


def exact_medians(df: DataFrame, group_cols: list[str], value: str) -> DataFrame:
    """Exact median of the non-null values per group (mean of the two middle
    values for an even count) and their number, from per-(group, value) counts and
    :func:`prefix_below`; no task holds all values of a group."""
    hist = (df.where(F.col(value).isNotNull()).groupBy(*group_cols, value)
            .agg(F.count(F.lit(1)).alias("n")))
    cum = prefix_below(hist, group_cols, value, ["n"])
    reached = F.col("n_below") + F.col("n")
    low_rank = F.floor((F.col("n_total") + 1) / 2)
    high_rank = F.floor(F.col("n_total") / 2) + 1
    return cum.groupBy(*group_cols).agg(
        ((F.min(F.when(reached >= low_rank, F.col(value)))
          + F.min(F.when(reached >= high_rank, F.col(value)))) / 2).alias("median"),
        F.max("n_total").alias("finite_values"))


def calibration_bins(df: DataFrame, group_cols: list[str], label: str = "label", score: str = "score",
                     bins: int = 10) -> DataFrame:
    """Reliability table per group: scores in [0, 1] fall in ``bins``
    equal-width bins (1.0 in the top one); per bin the rows, attacks, attack
    share, mean score and the gap between the two. Null, NaN and
    out-of-range scores are left out. One aggregation keyed by (group, bin),
    combined on the map side."""
    s = F.col(score)
    valid = s.isNotNull() & ~F.isnan(s) & (s >= 0) & (s <= 1)
    b = F.least(F.floor(s * bins), F.lit(bins - 1)).cast("int")
    agg = df.where(valid).groupBy(*group_cols, b.alias("bin")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        count_if(F.col(label) == 1).cast("bigint").alias("attacks"),
        F.avg(s).alias("mean_score"))
    share = F.col("attacks") / F.col("rows")
    return agg.select(*group_cols, "bin", (F.col("bin") / bins).alias("bin_low"),
                      ((F.col("bin") + 1) / bins).alias("bin_high"), "rows", "attacks",
                      share.alias("attack_share"), "mean_score", (share - F.col("mean_score")).alias("gap"))


def classification_report(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group five rows: classes '0' and '1' (precision, recall, F1,
    support), 'accuracy' (all three equal accuracy, support = accuracy),
    'macro avg' and 'weighted avg' (support = all rows)."""
    tn, fp, fn, tp = (F.col(c).cast("double") for c in ("true_negatives", "false_positives",
                                                        "false_negatives", "true_positives"))
    n = tn + fp + fn + tp
    p1, r1 = safe_div(tp, tp + fp), safe_div(tp, tp + fn)
    p0, r0 = safe_div(tn, tn + fn), safe_div(tn, tn + fp)
    f1_1 = safe_div(2 * tp, 2 * tp + fp + fn)
    f1_0 = safe_div(2 * tn, 2 * tn + fn + fp)
    s0, s1 = tn + fp, tp + fn
    acc = safe_div(tp + tn, n)

    def wavg(a, b):
        return safe_div(a * s0 + b * s1, n)

    rows = F.array(
        F.struct(F.lit("0").alias("row_name"), p0.alias("precision"), r0.alias("recall"),
                 f1_0.alias("f1_score"), s0.alias("support")),
        F.struct(F.lit("1").alias("row_name"), p1.alias("precision"), r1.alias("recall"),
                 f1_1.alias("f1_score"), s1.alias("support")),
        F.struct(F.lit("accuracy").alias("row_name"), acc.alias("precision"), acc.alias("recall"),
                 acc.alias("f1_score"), acc.alias("support")),
        F.struct(F.lit("macro avg").alias("row_name"), ((p0 + p1) / 2).alias("precision"),
                 ((r0 + r1) / 2).alias("recall"), ((f1_0 + f1_1) / 2).alias("f1_score"), n.alias("support")),
        F.struct(F.lit("weighted avg").alias("row_name"), wavg(p0, p1).alias("precision"),
                 wavg(r0, r1).alias("recall"), wavg(f1_0, f1_1).alias("f1_score"), n.alias("support")),
    )
    return counts.select(*group_cols, F.inline(rows))
