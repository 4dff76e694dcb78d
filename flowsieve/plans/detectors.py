"""Monitoring jobs for deployed detectors.

Scores are de-duplicated by score_id and joined to the flow label on
flow_uid. Both sides are hash-partitioned on flow_uid by their
de-duplication, so the join itself adds no shuffle. Per-detector metrics
are aggregates of the joined rows; score-ordered metrics (ROC-AUC,
threshold sweep, delay percentiles) first collapse rows to one per distinct
value and then take running sums split over value ranges, so one busy
detector does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsieve.functions import expressions as X
from flowsieve.operators import metrics as M
from flowsieve.operators.joins import join_small
from flowsieve.sources.tables import TableStore

DECILES = [round(0.1 * i, 1) for i in range(1, 10)]
QUANTILE_ACCURACY = 10_000


def _scored(spark: SparkSession, root: str, require_decision: bool = True) -> DataFrame:
    return TableStore(spark, root).scored_flows(require_decision=require_decision)


def detector_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """2x2 confusion counts of each detector's decisions against the flow labels."""
    return M.confusion_counts(_scored(spark, root), ["detector"], "Label_binary", "predicted")


def detector_binary_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, precision, recall, F1, exact ROC-AUC and error rates per detector."""
    scored = _scored(spark, root)
    rates = M.rates_from_counts(M.confusion_counts(scored, ["detector"], "Label_binary", "predicted"))
    auc = M.roc_auc(scored, ["detector"], "Label_binary", "score")
    return rates.join(auc, "detector", "left").select(
        "detector", "rows", "accuracy", "precision", "recall", "f1_score", "roc_auc",
        "false_positive_rate", "false_negative_rate")


def detector_classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support per detector."""
    counts = M.confusion_counts(_scored(spark, root), ["detector"], "Label_binary", "predicted")
    return M.classification_report(counts, ["detector"])


def detector_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall per detector at every distinct score as threshold."""
    scored = _scored(spark, root, require_decision=False).where(F.col("score").isNotNull())
    return M.threshold_sweep(scored, ["detector"], "Label_binary", "score")


def score_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Whether detector scores behave as probabilities: per detector and
    tenth of the score range, the labelled attack share against the mean
    score (a reliability table)."""
    scored = _scored(spark, root, require_decision=False)
    return M.calibration_bins(scored, ["detector"], "Label_binary", "score")


def detector_recall_by_attack(spark: SparkSession, root: str) -> DataFrame:
    """Share of each attack's scored flows that each detector flagged."""
    scored = _scored(spark, root).withColumn("attack", X.clean_label("label"))
    attacks = scored.where(F.col("attack").isNotNull() & (F.col("attack") != "benign"))
    return (attacks.groupBy("detector", "attack")
            .agg(F.count(F.lit(1)).cast("bigint").alias("flows"),
                 X.count_if(F.col("predicted") == 1).alias("detected"))
            .withColumn("recall", F.col("detected") / F.col("flows")))


def detector_daily_drift(spark: SparkSession, root: str) -> DataFrame:
    """Daily volume, mean score, alert rate and attack share per detector,
    with the change of the mean score against the previous day with rows."""
    scored = _scored(spark, root, require_decision=False).withColumn("day", F.to_date("scored_at"))
    daily = scored.groupBy("detector", "day").agg(
        F.count(F.lit(1)).cast("bigint").alias("scores"),
        X.count_if(F.col("score").isNull()).alias("null_scores"),
        F.avg("score").alias("mean_score"),
        X.safe_div(F.sum(F.when(F.col("predicted") == 1, 1).otherwise(0)), F.count("predicted"), None).alias("alert_rate"),
        F.avg(F.col("Label_binary").cast("double")).alias("attack_share"),
    )
    prev = F.lag("mean_score").over(Window.partitionBy("detector").orderBy("day"))
    return daily.withColumn("mean_score_change", F.col("mean_score") - prev)


def error_rates(spark: SparkSession, root: str) -> DataFrame:
    """False-positive and false-negative rates of each detector and each
    trained model, with the class totals behind them."""
    cells = ["true_negatives", "false_positives", "false_negatives", "true_positives"]
    none = F.lit(None).cast("string")
    detectors = M.confusion_counts(_scored(spark, root), ["detector"], "Label_binary", "predicted").select(
        F.lit("detector").alias("model_kind"), F.col("detector").alias("model_id"), none.alias("study_id"), none.alias("experiment"), *cells)
    runs = TableStore(spark, root).experiment_runs().dropna(subset=cells).select(
        F.lit("run").alias("model_kind"), F.col("run_id").cast("string").alias("model_id"), "study_id", "experiment", *cells)
    return M.rates_from_counts(detectors.unionByName(runs)).select(
        "model_kind", "model_id", "study_id", "experiment",
        (F.col("true_negatives") + F.col("false_positives")).alias("benign_total"),
        (F.col("false_negatives") + F.col("true_positives")).alias("attack_total"),
        "false_positives", "false_negatives", "false_positive_rate", "false_negative_rate")


def detector_pair_comparison(spark: SparkSession, root: str) -> DataFrame:
    """How often every two detectors are right and wrong on the flows that both scored; a detector's latest score counts.

    Flows are first counted by which detectors were right and wrong on them.
    Pairs are only formed among these few combinations."""
    latest = _scored(spark, root).groupBy("flow_uid", "detector").agg(
        F.max_by(F.col("predicted") == F.col("Label_binary"), F.struct("scored_at", "score_id")).alias("right"))
    combined = (latest.groupBy("flow_uid").agg(F.array_sort(F.collect_list(F.struct("detector", "right"))).alias("of"))
                .groupBy("of").agg(F.count(F.lit(1)).alias("n")))
    pairs = (combined.withColumn("a", F.explode("of")).withColumn("b", F.explode("of")).where("a.detector < b.detector"))
    a, b = F.col("a.right"), F.col("b.right")
    outcomes = {"flows": F.lit(True), "both_right": a & b, "only_a_right": a & ~b, "only_b_right": ~a & b, "both_wrong": ~a & ~b}
    return pairs.groupBy(F.col("a.detector").alias("detector_a"), F.col("b.detector").alias("detector_b")).agg(
        *[F.sum(F.when(hit, F.col("n")).otherwise(0)).alias(name) for name, hit in outcomes.items()])


def detector_score_latency(spark: SparkSession, root: str) -> DataFrame:
    """Median, 95th percentile (nearest rank) and maximum delay between flow
    start and scoring per detector, and the count of negative delays."""
    store = TableStore(spark, root)
    flows = store.merged_flows(["timestamp"]).where(F.col("timestamp").isNotNull())
    joined = store.detector_scores().join(flows, "flow_uid", "inner")
    delay = (F.unix_micros("scored_at") - F.unix_micros("timestamp")) / F.lit(1e6)
    with_delay = joined.select("detector", delay.alias("delay"))
    return M.nearest_rank_quantiles(
        with_delay, ["detector"], "delay", {"p50_delay": 0.5, "p95_delay": 0.95},
        extra_aggs=[F.max("delay").alias("max_delay"),
                    F.sum(F.when(F.col("delay") < 0, F.col("n")).otherwise(0)).cast("bigint")
                    .alias("negative_delays")])


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Score deciles per detector from mergeable quantile sketches (one pass,
    rank error 1e-4 of n), with the exact count of non-null scores."""
    scores = TableStore(spark, root).detector_scores().where(F.col("score").isNotNull())
    qs = F.array(*[F.lit(q) for q in DECILES])
    agg = scores.groupBy("detector").agg(
        F.percentile_approx("score", qs, QUANTILE_ACCURACY).alias("_v"),
        F.count(F.lit(1)).cast("bigint").alias("n"))
    return agg.select("detector", F.inline(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))), "n") \
        .select("detector", F.col("q").cast("double").alias("q"), "value", "n")


def validate_detector_registry(spark: SparkSession, root: str) -> DataFrame:
    """Registry checks per detector: features known and distinct, count
    matching, threshold in [0, 1], scores outside the service period, and
    scores naming no registered detector."""
    store = TableStore(spark, root)
    detectors = store.detectors()
    columns = F.array(*[F.lit(c) for c in store.flows().columns])
    checks = detectors.select(
        "detector",
        (F.size(F.array_except("features", columns)) == 0).alias("features_known"),
        (F.size(F.array_distinct("features")) == F.size("features")).alias("features_distinct"),
        (F.col("feature_count") == F.size("features")).alias("count_matches"),
        ((F.col("threshold") >= 0) & (F.col("threshold") <= 1)).alias("threshold_ok"),
    )
    scores = store.detector_scores().select("score_id", "detector", "scored_at")
    periods = detectors.select("detector", "deployed_at", "retired_at")
    outside = (join_small(scores, periods, "detector")
               .where((F.col("scored_at") < F.col("deployed_at"))
                      | (F.col("retired_at").isNotNull() & (F.col("scored_at") >= F.col("retired_at"))))
               .groupBy("detector").agg(F.count_distinct("score_id").cast("bigint").alias("scores_outside_service")))
    unknown = (join_small(scores, detectors.select("detector"), "detector", "left_anti")
               .agg(F.count_distinct("score_id").cast("bigint").alias("unknown_detector_scores")))
    return (checks.join(outside, "detector", "left").crossJoin(unknown)
            .select("detector", "features_known", "features_distinct", "count_matches", "threshold_ok",
                    F.coalesce("scores_outside_service", F.lit(0)).cast("bigint").alias("scores_outside_service"),
                    "unknown_detector_scores"))
