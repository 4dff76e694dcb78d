"""Analytics over the model-selection registry: runs of forests trained on
feature subsets, grouped into studies.

Inputs are the de-duplicated ``runs`` table (one row per run) and a
``feature_sets`` table (run_id, feature) of distinct, trimmed feature names.
Every operator is keyed by ``study_id``: aggregations group by it, windows
partition by it, and joins are equi-joins on it, so the work spreads over
studies and a study (about 76 runs) is always small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions import expressions as X

BASELINE = "Baseline_65"
TOP10 = "Top_10"
BASELINE_FEATURES = 65
RANDOM_SIZES = (5, 8, 10, 12, 15, 20, 30)
EQUAL_F1_MARGIN = 1e-4
TRADEOFF_TOLERANCE = 0.005

DESCRIBED_METRICS = ("accuracy", "precision", "recall", "f1_score", "roc_auc", "false_positives",
                     "false_negatives", "training_time_seconds", "test_prediction_time_seconds")
SIZE_OUTCOMES = ("accuracy", "precision", "recall", "f1_score", "roc_auc", "false_negatives",
                 "training_time_seconds")

# Ranked lists of random runs: (name, ordering keys); later keys break ties.
RANKINGS = (
    ("top_10_by_f1", [("f1_score", "desc"), ("recall", "desc"), ("roc_auc", "desc"), ("false_negatives", "asc")]),
    ("top_10_by_roc_auc", [("roc_auc", "desc"), ("f1_score", "desc"), ("recall", "desc"),
                           ("false_negatives", "asc")]),
    ("top_10_by_recall", [("recall", "desc"), ("f1_score", "desc"), ("roc_auc", "desc"),
                          ("false_negatives", "asc")]),
    ("top_10_by_lowest_fn", [("false_negatives", "asc"), ("f1_score", "desc"), ("recall", "desc")]),
    ("top_10_by_lowest_fp", [("false_positives", "asc"), ("f1_score", "desc"), ("precision", "desc")]),
)
IMPORTANCE_GROUP = "top_10_importance_selected"
GROUP_ORDER = tuple(name for name, _ in RANKINGS) + (IMPORTANCE_GROUP,)

# Best single run per criterion.
CRITERIA = (
    ("f1", "f1_score", [("f1_score", "desc"), ("recall", "desc"), ("roc_auc", "desc"), ("false_negatives", "asc")]),
    ("recall", "recall", [("recall", "desc"), ("f1_score", "desc"), ("roc_auc", "desc"),
                          ("false_negatives", "asc")]),
    ("roc_auc", "roc_auc", [("roc_auc", "desc"), ("f1_score", "desc"), ("recall", "desc"),
                            ("false_negatives", "asc")]),
    ("accuracy", "accuracy", [("accuracy", "desc"), ("f1_score", "desc"), ("recall", "desc"),
                              ("false_negatives", "asc")]),
)
TOP_MODEL_ORDER = [("f1_score", "desc"), ("recall", "desc"), ("roc_auc", "desc"), ("false_negatives", "asc")]


def _order(keys) -> list:
    cols = [F.desc_nulls_last(c) if d == "desc" else F.asc_nulls_last(c) for c, d in keys]
    return cols + [F.asc("feature_count"), F.asc("experiment")]


def random_runs(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("method") == "random")


def feature_sets(features: DataFrame, all_runs: DataFrame) -> DataFrame:
    """(run_id, feature): distinct trimmed names of runs present in the registry."""
    known = all_runs.select("run_id").distinct()
    return (features.select("run_id", X.strip_unicode("feature_name").alias("feature"))
            .join(known, "run_id", "left_semi").distinct())


def reference_runs(runs: DataFrame) -> DataFrame:
    """Per study the Baseline_65 and Top_10 metrics side by side (null when absent)."""
    refs = runs.where(F.col("experiment").isin(BASELINE, TOP10))
    return refs.groupBy("study_id").agg(
        F.min_by(F.when(F.col("experiment") == BASELINE, F.col("f1_score")),
                 F.when(F.col("experiment") == BASELINE, F.col("run_id"))).alias("baseline_f1"),
        F.min_by(F.when(F.col("experiment") == TOP10, F.col("f1_score")),
                 F.when(F.col("experiment") == TOP10, F.col("run_id"))).alias("top10_f1"),
        F.max((F.col("experiment") == BASELINE).cast("int")).alias("_has_b"),
        F.max((F.col("experiment") == TOP10).cast("int")).alias("_has_t"),
    )


def baseline_rows(runs: DataFrame) -> DataFrame:
    """One row per study: the Baseline_65 run's metrics, prefixed ``base_``."""
    base = runs.where(F.col("experiment") == BASELINE)
    first = Window.partitionBy("study_id").orderBy("run_id")
    base = base.withColumn("_rn", F.row_number().over(first)).where("_rn = 1")
    keep = ["accuracy", "precision", "recall", "f1_score", "roc_auc", "false_negatives",
            "training_time_seconds", "test_prediction_time_seconds"]
    return base.select("study_id", *[F.col(c).alias(f"base_{c}") for c in keep])


def describe_metrics(runs: DataFrame, by_size: bool = False) -> DataFrame:
    """min, max, mean, median and sample std of nine metrics over random runs,
    per study (and per subset size when ``by_size``). Nulls are skipped."""
    keys = ["study_id"] + (["feature_count"] if by_size else [])
    long = random_runs(runs).select(*keys, X.stack_columns(
        list(DESCRIBED_METRICS), name_col="metric", with_position=False))
    out = long.where(F.col("value").isNotNull()).groupBy(*keys, "metric").agg(
        F.count("value").cast("bigint").alias("runs"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.avg("value").alias("mean"), F.median("value").alias("median"),
        F.stddev_samp("value").alias("std"),
    )
    out = out.withColumn("std", F.when(F.col("runs") > 1, F.col("std")))
    if by_size:
        out = out.withColumn("group_label", F.concat(F.lit("feature_count_"), F.col("feature_count")))
        return out.select("study_id", "feature_count", "metric", "group_label", "runs", "min", "max",
                          "mean", "median", "std")
    return out.select("study_id", "metric", "runs", "min", "max", "mean", "median", "std")


def feature_count_summary(runs: DataFrame) -> DataFrame:
    """Per study and subset size: how random subsets perform and cost on average."""
    r = random_runs(runs)
    return r.groupBy("study_id", "feature_count").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        ((BASELINE_FEATURES - F.min("feature_count")) / BASELINE_FEATURES * 100.0).alias("reduction_percent"),
        F.avg("f1_score").alias("f1_mean"), F.median("f1_score").alias("f1_median"),
        F.stddev_samp("f1_score").alias("f1_std"), F.max("f1_score").alias("f1_max"),
        F.min("f1_score").alias("f1_min"),
        F.avg("accuracy").alias("accuracy_mean"), F.avg("recall").alias("recall_mean"),
        F.avg("roc_auc").alias("roc_auc_mean"),
        F.avg("false_positives").alias("false_positives_mean"),
        F.avg("false_negatives").alias("false_negatives_mean"),
        F.avg("training_time_seconds").alias("training_time_mean"),
        F.avg("test_prediction_time_seconds").alias("prediction_time_mean"),
    )


def model_comparison(runs: DataFrame) -> DataFrame:
    """Every run of a study against its Baseline_65: reduction and deltas."""
    joined = runs.join(baseline_rows(runs), "study_id", "inner")
    delta = {m: (F.col(m) - F.col(f"base_{m}")).alias(f"delta_{m}")
             for m in ("accuracy", "precision", "recall", "f1_score", "roc_auc")}
    return joined.select(
        "study_id", "experiment", "method", "feature_count",
        ((BASELINE_FEATURES - F.col("feature_count")) / BASELINE_FEATURES * 100.0).alias("reduction_percent"),
        *delta.values(),
        (F.col("false_negatives") - F.col("base_false_negatives")).cast("bigint").alias("delta_false_negatives"),
        X.safe_div((F.col("training_time_seconds") - F.col("base_training_time_seconds")) * 100.0,
                   F.col("base_training_time_seconds"), None).alias("training_time_change_percent"),
    )


def choose_tradeoff_model(runs: DataFrame) -> DataFrame:
    """Per study the smallest top-k model keeping F1 and recall within 0.005
    of the baseline (all top-k runs compete when none qualifies)."""
    topk = runs.where(F.col("method") == "importance_topk").join(baseline_rows(runs), "study_id", "inner")
    ok = ((F.col("f1_score") >= F.col("base_f1_score") - TRADEOFF_TOLERANCE)
          & (F.col("recall") >= F.col("base_recall") - TRADEOFF_TOLERANCE))
    study = Window.partitionBy("study_id")
    cand = (topk.withColumn("within_tolerance", F.coalesce(ok, F.lit(False)))
            .withColumn("_any", F.max(F.col("within_tolerance").cast("int")).over(study))
            .where((F.col("_any") == 0) | F.col("within_tolerance")))
    order = Window.partitionBy("study_id").orderBy(
        F.desc(BASELINE_FEATURES - F.col("feature_count")), F.desc_nulls_last("f1_score"),
        F.desc_nulls_last("recall"), F.desc_nulls_last("roc_auc"), F.asc_nulls_last("false_negatives"),
        F.asc_nulls_last("training_time_seconds"), F.asc("experiment"))
    return (cand.withColumn("_rn", F.row_number().over(order)).where("_rn = 1")
            .select("study_id", "experiment", "feature_count", "f1_score", "recall", "within_tolerance"))


def classify_vs_reference(runs: DataFrame) -> DataFrame:
    """Each random run against Baseline_65 and Top_10 by F1 (studies having both)."""
    refs = reference_runs(runs).where((F.col("_has_b") == 1) & (F.col("_has_t") == 1))
    joined = random_runs(runs).join(refs, "study_id", "inner")
    db = F.col("f1_score") - F.col("baseline_f1")
    dt = F.col("f1_score") - F.col("top10_f1")

    def status(d):
        return (F.when(d > EQUAL_F1_MARGIN, F.lit("Better"))
                .when(d < -EQUAL_F1_MARGIN, F.lit("Worse")).otherwise(F.lit("Approximately equal")))

    return joined.select(
        "study_id", "experiment", "feature_count", "run_id",
        db.alias("delta_vs_baseline"), dt.alias("delta_vs_top10"),
        status(db).alias("status_vs_baseline"), status(dt).alias("status_vs_top10"),
        F.coalesce(db > 0, F.lit(False)).alias("beats_baseline"),
        F.coalesce(dt > 0, F.lit(False)).alias("beats_top10"),
    )


def success_counts_by_size(classified: DataFrame) -> DataFrame:
    """Per study (with classified runs) and planned size: runs and how many
    beat each reference, zeros included."""
    sizes = classified.sparkSession.createDataFrame([(s,) for s in RANDOM_SIZES], "feature_count int")
    grid = classified.select("study_id").distinct().crossJoin(F.broadcast(sizes))
    counts = classified.groupBy("study_id", "feature_count").agg(
        F.count(F.lit(1)).alias("runs"),
        X.count_if(F.col("beats_baseline")).alias("beat_baseline"),
        X.count_if(F.col("beats_top10")).alias("beat_top10"))
    return grid.join(counts, ["study_id", "feature_count"], "left").select(
        "study_id", "feature_count",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("runs", "beat_baseline", "beat_top10")])


def feature_frequency(runs: DataFrame, sets: DataFrame) -> DataFrame:
    """Per study and feature: random runs containing it, their percent, counts
    per planned size, and a rank (appearances desc, feature asc)."""
    r = random_runs(runs).select("study_id", "run_id", "feature_count")
    per_study = r.groupBy("study_id").agg(F.count(F.lit(1)).alias("_runs"))
    member = r.join(sets, "run_id", "inner")
    wide = (member.groupBy("study_id", "feature").pivot("feature_count", list(RANDOM_SIZES))
            .agg(F.count(F.lit(1))))
    total = member.groupBy("study_id", "feature").agg(F.count(F.lit(1)).cast("bigint").alias("appearances"))
    out = total.join(wide, ["study_id", "feature"]).join(per_study, "study_id")
    rank = F.row_number().over(Window.partitionBy("study_id").orderBy(F.desc("appearances"), F.asc("feature")))
    return out.select(
        "study_id", "feature", rank.alias("rank"), "appearances",
        (F.col("appearances") / F.col("_runs") * 100.0).alias("percent_of_runs"),
        *[F.coalesce(F.col(str(s)), F.lit(0)).cast("bigint").alias(f"size_{s}") for s in RANDOM_SIZES])


def feature_enrichment(classified: DataFrame, sets: DataFrame) -> DataFrame:
    """Per study, success group and feature: share among the group's runs
    over share among all classified runs."""
    runs = classified.select("study_id", "run_id", "beats_baseline", "beats_top10")
    member = runs.join(sets, "run_id", "inner")
    groups = F.array(
        F.struct(F.lit("beats_baseline").alias("group"), F.col("beats_baseline").alias("hit")),
        F.struct(F.lit("beats_top10").alias("group"), F.col("beats_top10").alias("hit")))
    sizes = runs.select("study_id", F.inline(groups)).groupBy("study_id", "group").agg(
        F.count(F.lit(1)).alias("_all"), X.count_if(F.col("hit")).alias("_grp"))
    feat = member.select("study_id", "feature", F.inline(groups)).groupBy("study_id", "group", "feature").agg(
        F.count(F.lit(1)).alias("_with"), X.count_if(F.col("hit")).alias("successful_runs"))
    out = feat.join(sizes, ["study_id", "group"])
    share_s = F.when(F.col("_grp") > 0, F.col("successful_runs") / F.col("_grp")).otherwise(F.lit(0.0))
    share_a = F.col("_with") / F.col("_all")
    return out.select(
        "study_id", "group", "feature", F.col("successful_runs").cast("bigint").alias("successful_runs"),
        share_s.alias("share_successful"), share_a.alias("share_all"),
        F.when(share_a > 0, share_s / share_a).alias("enrichment"))


def feature_outcome(runs: DataFrame, sets: DataFrame) -> DataFrame:
    """Per study and feature: F1 of random runs with and without the feature."""
    r = random_runs(runs).select("study_id", "run_id", "f1_score")
    member = r.join(sets, "run_id", "inner").select("study_id", "run_id", "feature")
    feats = member.select("study_id", "feature").distinct()
    grid = feats.join(r, "study_id").join(member.withColumn("_in", F.lit(True)),
                                           ["study_id", "run_id", "feature"], "left")
    has = F.coalesce(F.col("_in"), F.lit(False))
    out = grid.groupBy("study_id", "feature").agg(
        X.count_if(has).alias("runs_with"),
        F.avg(F.when(has, F.col("f1_score"))).alias("mean_f1_with"),
        F.median(F.when(has, F.col("f1_score"))).alias("median_f1_with"),
        X.count_if(~has).alias("runs_without"),
        F.avg(F.when(~has, F.col("f1_score"))).alias("mean_f1_without"),
        F.median(F.when(~has, F.col("f1_score"))).alias("median_f1_without"),
    )
    return out.withColumn("difference", F.col("mean_f1_with") - F.col("mean_f1_without"))


def ranked_random_runs(runs: DataFrame, limit: int = 10) -> DataFrame:
    """Five top-10 lists of random runs per study."""
    r = random_runs(runs)
    parts = []
    for name, keys in RANKINGS:
        w = Window.partitionBy("study_id").orderBy(*_order(keys))
        parts.append(r.withColumn("position", F.row_number().over(w)).where(F.col("position") <= limit)
                     .withColumn("ranking", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("study_id", "ranking", "position", "experiment", "feature_count", "f1_score",
                      "roc_auc", "recall", "false_negatives", "false_positives", "run_id")


def best_random_by_metric(runs: DataFrame) -> DataFrame:
    """Best random run per study for F1, recall, ROC-AUC and accuracy."""
    r = random_runs(runs)
    parts = []
    for name, metric, keys in CRITERIA:
        w = Window.partitionBy("study_id").orderBy(*_order(keys))
        parts.append(r.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(
            "study_id", F.lit(name).alias("criterion"), "experiment", "feature_count",
            F.col(metric).alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_models_per_study(runs: DataFrame, k: int = 5) -> DataFrame:
    """The k best random runs per study by F1, recall, ROC-AUC, fewest FN."""
    w = Window.partitionBy("study_id").orderBy(*_order(TOP_MODEL_ORDER))
    return (random_runs(runs).withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= k)
            .select("study_id", "position", "experiment", "run_id", "f1_score"))


def baseline_importance_ranking(runs: DataFrame, features: DataFrame) -> DataFrame:
    """The baseline run's features ranked by impurity importance, with the
    running share and the smallest top-k subset holding each feature."""
    base = runs.where(F.col("experiment") == BASELINE).select("study_id", "run_id")
    f = (features.join(base, "run_id", "inner")
         .select("study_id", "position", X.strip_unicode("feature_name").alias("feature"), "importance")
         .where(F.col("importance").isNotNull()))
    w = Window.partitionBy("study_id").orderBy(F.desc("importance"), F.asc("position"))
    ranked = f.withColumn("rank", F.row_number().over(w))
    cum = F.sum("importance").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    in_top = F.expr("CASE WHEN rank <= 10 THEN 10 WHEN rank <= 20 THEN 20 WHEN rank <= 30 THEN 30 "
                    "WHEN rank <= 40 THEN 40 WHEN rank <= 50 THEN 50 WHEN rank <= 65 THEN 65 END")
    return ranked.select("study_id", "feature", "importance", F.col("rank").cast("int").alias("rank"),
                         cum.alias("cumulative"), in_top.cast("int").alias("in_top"))


def combined_model_comparison(runs: DataFrame) -> DataFrame:
    """Reference models and random runs of each study with F1 deltas."""
    refs = reference_runs(runs).where((F.col("_has_b") == 1) & (F.col("_has_t") == 1))
    joined = runs.join(refs, "study_id", "inner")
    mtype = F.when(F.col("method").isin("baseline", "importance_topk"), F.lit("reference")) \
        .when(F.col("method") == "random", F.lit("random"))
    return joined.select(
        "study_id", "experiment", mtype.alias("model_type"), "feature_count", "accuracy", "precision",
        "recall", "f1_score", "roc_auc", "false_negatives",
        (F.col("f1_score") - F.col("baseline_f1")).alias("f1_delta_vs_baseline"),
        (F.col("f1_score") - F.col("top10_f1")).alias("f1_delta_vs_top10"))


def group_feature_sets(runs: DataFrame, sets: DataFrame) -> DataFrame:
    """(study_id, group, feature): the union of features of each ranked list
    and the Top_10 run's features."""
    ranked = ranked_random_runs(runs).select("study_id", F.col("ranking").alias("group"), "run_id")
    top10 = runs.where(F.col("experiment") == TOP10).select(
        "study_id", F.lit(IMPORTANCE_GROUP).alias("group"), "run_id")
    return ranked.unionByName(top10).join(sets, "run_id").select("study_id", "group", "feature").distinct()


def feature_overlap_pairs(runs: DataFrame, sets: DataFrame) -> DataFrame:
    """Per study every ordered pair of groups: sizes, overlap, Jaccard, shared names."""
    found = group_feature_sets(runs, sets).groupBy("study_id", "group").agg(
        F.array_sort(F.collect_set("feature")).alias("fs"))
    groups = runs.select("study_id").distinct().withColumn("group", F.explode(F.array(*map(F.lit, GROUP_ORDER))))
    gsets = (groups.join(found, ["study_id", "group"], "left")
             .withColumn("fs", F.coalesce("fs", F.array().cast("array<string>"))))
    a = gsets.select("study_id", F.col("group").alias("group_a"), F.col("fs").alias("fa"))
    b = gsets.select("study_id", F.col("group").alias("group_b"), F.col("fs").alias("fb"))
    pairs = a.join(b, "study_id")
    inter = F.array_sort(F.array_intersect("fa", "fb"))
    union = F.size(F.array_union("fa", "fb"))
    return pairs.select(
        "study_id", "group_a", "group_b",
        F.size("fa").cast("bigint").alias("features_in_a"), F.size("fb").cast("bigint").alias("features_in_b"),
        F.size(inter).cast("bigint").alias("overlap_count"),
        F.when(union > 0, F.size(inter) / union).otherwise(F.lit(0.0)).alias("jaccard"),
        F.array_join(inter, "; ").alias("overlap_features"))


def feature_group_occurrence(runs: DataFrame, sets: DataFrame) -> DataFrame:
    """Per study and feature of its runs: in how many groups it appears, and which."""
    study_feats = runs.select("study_id", "run_id").join(sets, "run_id").select("study_id", "feature").distinct()
    order = F.create_map(*[x for i, g in enumerate(GROUP_ORDER) for x in (F.lit(g), F.lit(i))])
    hits = group_feature_sets(runs, sets).withColumn("_o", F.element_at(order, F.col("group")))
    per = hits.groupBy("study_id", "feature").agg(
        F.count(F.lit(1)).alias("group_count"),
        F.array_sort(F.collect_list(F.struct("_o", "group"))).alias("_g"))
    out = study_feats.join(per, ["study_id", "feature"], "left")
    return out.select(
        "study_id", "feature", F.coalesce("group_count", F.lit(0)).cast("int").alias("group_count"),
        F.coalesce(F.array_join(F.transform("_g", lambda s: s["group"]), "; "), F.lit("")).alias("groups"))


def size_outcome_correlation(runs: DataFrame) -> DataFrame:
    """Pearson and Spearman (average ranks) of subset size against seven outcomes."""
    long = random_runs(runs).select("study_id", "run_id", F.col("feature_count").cast("double").alias("x"),
                                    X.stack_columns(list(SIZE_OUTCOMES), name_col="outcome",
                                                    with_position=False))
    long = long.where(F.col("value").isNotNull())
    part = ["study_id", "outcome"]

    def avg_rank(c):
        w = Window.partitionBy(*part).orderBy(c)
        ties = Window.partitionBy(*part, c)
        return F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / 2.0

    # A constant input has no correlation; leave its rows out of the sums instead of dividing by zero.
    whole = Window.partitionBy(*part)
    varies = (F.min("x").over(whole) != F.max("x").over(whole)) & (F.min("value").over(whole) != F.max("value").over(whole))
    ranked = (long.withColumn("rx", avg_rank("x")).withColumn("ry", avg_rank("value")).withColumn("_varies", varies)
              .withColumns({c: F.when(F.col("_varies"), F.col(c)) for c in ("x", "value", "rx", "ry")}))
    agg = ranked.groupBy(*part).agg(F.count(F.lit(1)).cast("bigint").alias("runs"),
                                    F.corr("x", "value").alias("_p"), F.corr("rx", "ry").alias("_s"))

    def clean(c):
        return F.when((F.col("runs") >= 2) & ~F.isnan(F.col(c)), F.col(c))

    return agg.select("study_id", "outcome", "runs", clean("_p").alias("pearson"), clean("_s").alias("spearman"))


def efficiency_vs_baseline(runs: DataFrame) -> DataFrame:
    """Training and prediction time saved per size against the baseline, in percent."""
    means = random_runs(runs).groupBy("study_id", "feature_count").agg(
        F.avg("training_time_seconds").alias("_t"), F.avg("test_prediction_time_seconds").alias("_p"))
    joined = means.join(baseline_rows(runs), "study_id", "inner")
    bt, bp = F.col("base_training_time_seconds"), F.col("base_test_prediction_time_seconds")
    return joined.select(
        "study_id", "feature_count",
        X.safe_div((bt - F.col("_t")) * 100.0, bt, None).alias("train_saving_percent"),
        X.safe_div((bp - F.col("_p")) * 100.0, bp, None).alias("predict_saving_percent"))


def extremes_by_size(summary: DataFrame, classified: DataFrame, frequency: DataFrame) -> DataFrame:
    """Per study: size with the best mean F1, the most stable size, the
    smallest size beating the baseline, and the most frequent feature."""
    best = summary.where(F.col("f1_mean").isNotNull()).groupBy("study_id").agg(
        F.min_by("feature_count", F.struct(-F.col("f1_mean"), F.col("feature_count"))).alias("best_mean_f1_size"))
    stable = summary.where(F.col("f1_std").isNotNull()).groupBy("study_id").agg(
        F.min_by("feature_count", F.struct("f1_std", "feature_count")).alias("most_stable_size"))
    beating = classified.where("beats_baseline").groupBy("study_id").agg(
        F.min("feature_count").alias("smallest_beating_size"))
    top = frequency.where(F.col("rank") == 1).select("study_id", F.col("feature").alias("most_frequent_feature"))
    studies = summary.select("study_id").union(frequency.select("study_id")).distinct()
    return (studies.join(best, "study_id", "left").join(stable, "study_id", "left")
            .join(beating, "study_id", "left").join(top, "study_id", "left")
            .select("study_id", F.col("best_mean_f1_size").cast("int"), F.col("most_stable_size").cast("int"),
                    F.col("smallest_beating_size").cast("int"), "most_frequent_feature"))


def validate_experiment_inputs(all_runs: DataFrame, features: DataFrame, known_features: list[str],
                               planned_random: int = 70) -> DataFrame:
    """Per study: run counts, unique names, references present, feature-set
    size mismatches, unknown names, repeated (run, name) pairs and repeated
    random sets; ``valid`` when every check passes."""
    trimmed = (features.join(all_runs.select("run_id"), "run_id", "left_semi")
               .select("run_id", X.strip_unicode("feature_name").alias("feature")))
    sets = trimmed.distinct()
    sizes = sets.groupBy("run_id").agg(F.count(F.lit(1)).alias("_size"),
                                       F.array_join(F.array_sort(F.collect_list("feature")), "\u0001").alias("_key"))
    repeated = (trimmed.groupBy("run_id", "feature").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
                .groupBy("run_id").agg(F.count(F.lit(1)).alias("_rep")))
    runs = (all_runs.join(sizes, "run_id", "left").join(repeated, "run_id", "left")
            .withColumn("_size", F.coalesce("_size", F.lit(0))))
    dup = Window.partitionBy("study_id", "_key").orderBy("experiment", "run_id")
    rand = runs.where(F.col("method") == "random")
    dups = (rand.withColumn("_k", F.row_number().over(dup)).groupBy("study_id")
            .agg(X.count_if(F.col("_k") > 1).alias("duplicate_random_sets")))
    unknown = (sets.where(~F.col("feature").isin(*known_features))
               .join(all_runs.select("run_id", "study_id"), "run_id")
               .groupBy("study_id").agg(F.count_distinct("feature").cast("bigint").alias("unknown_features")))
    base = runs.groupBy("study_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        X.count_if(F.col("method") == "random").alias("random_runs"),
        (F.count("experiment") == F.count_distinct("experiment")).alias("names_unique"),
        ((F.max((F.col("experiment") == BASELINE).cast("int")) == 1)
         & (F.max((F.col("experiment") == TOP10).cast("int")) == 1)).alias("has_references"),
        X.count_if(F.col("_size") != F.col("feature_count")).alias("count_mismatches"),
        F.coalesce(F.sum("_rep"), F.lit(0)).cast("bigint").alias("repeated_pairs"),
    )
    out = (base.join(unknown, "study_id", "left").join(dups, "study_id", "left")
           .withColumn("unknown_features", F.coalesce("unknown_features", F.lit(0)).cast("bigint"))
           .withColumn("duplicate_random_sets", F.coalesce("duplicate_random_sets", F.lit(0)).cast("bigint")))
    valid = ((F.col("random_runs") == planned_random) & F.col("names_unique") & F.col("has_references")
             & (F.col("count_mismatches") == 0) & (F.col("unknown_features") == 0)
             & (F.col("repeated_pairs") == 0) & (F.col("duplicate_random_sets") == 0))
    return out.select("study_id", "runs", "random_runs", "names_unique", "has_references", "count_mismatches",
                      "unknown_features", "repeated_pairs", "duplicate_random_sets", valid.alias("valid"))
