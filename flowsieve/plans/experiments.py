"""Jobs over the model-selection registry (experiment_runs, experiment_features).

Runs are taken a run_id once and, unless stated, only with status 'ok'.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.columns import flow_stat_columns, model_features
from flowsieve.operators import experiments as E
from flowsieve.operators import stored_results
from flowsieve.session import root_path
from flowsieve.sources.reports import write_table
from flowsieve.sources.tables import EXPERIMENT_FEATURES, TableStore


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return TableStore(spark, root).experiment_runs()


def _sets(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, root)
    return E.feature_sets(store.experiment_features(), store.experiment_runs(ok_only=False))


def describe_experiment_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of nine metrics over each study's random runs."""
    return E.describe_metrics(_runs(spark, root))


def describe_metrics_by_size(spark: SparkSession, root: str) -> DataFrame:
    """The same description split by subset size."""
    return E.describe_metrics(_runs(spark, root), by_size=True)


def feature_count_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean performance and cost of random subsets per study and size."""
    return E.feature_count_summary(_runs(spark, root))


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Every model of a study against its 65-feature baseline."""
    return E.model_comparison(_runs(spark, root))


def choose_tradeoff_model(spark: SparkSession, root: str) -> DataFrame:
    """The smallest top-k model within tolerance of the baseline, per study."""
    return E.choose_tradeoff_model(_runs(spark, root))


def classify_vs_reference(spark: SparkSession, root: str) -> DataFrame:
    """Random runs labelled Better / Worse / Approximately equal against the references."""
    return E.classify_vs_reference(_runs(spark, root)).drop("run_id")


def success_counts_by_size(spark: SparkSession, root: str) -> DataFrame:
    """Per study and planned size, random runs beating each reference."""
    return E.success_counts_by_size(E.classify_vs_reference(_runs(spark, root)))


def feature_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How often each feature appears across a study's random subsets."""
    return E.feature_frequency(_runs(spark, root), _sets(spark, root))


def feature_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Over-representation of features among subsets beating a reference."""
    return E.feature_enrichment(E.classify_vs_reference(_runs(spark, root)), _sets(spark, root))


def feature_outcome(spark: SparkSession, root: str) -> DataFrame:
    """F1 of random subsets with and without each feature."""
    return E.feature_outcome(_runs(spark, root), _sets(spark, root))


def ranked_random_runs(spark: SparkSession, root: str) -> DataFrame:
    """Five top-10 lists of random runs per study."""
    return E.ranked_random_runs(_runs(spark, root)).drop("run_id")


def best_random_by_metric(spark: SparkSession, root: str) -> DataFrame:
    """The best random run of each study for four criteria."""
    return E.best_random_by_metric(_runs(spark, root))


def top_models_per_study(spark: SparkSession, root: str) -> DataFrame:
    """The five best random runs of each study."""
    return E.top_models_per_study(_runs(spark, root))


def baseline_importance_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The baseline run's features by importance, cumulative share and top-k membership."""
    return E.baseline_importance_ranking(_runs(spark, root), TableStore(spark, root).experiment_features())


def combined_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Reference and random models of each study with F1 deltas."""
    return E.combined_model_comparison(_runs(spark, root))


def feature_overlap_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Overlap and Jaccard of the feature unions of the ranked lists and Top_10."""
    return E.feature_overlap_pairs(_runs(spark, root), _sets(spark, root))


def feature_group_occurrence(spark: SparkSession, root: str) -> DataFrame:
    """In how many high-performing groups each feature of a study appears."""
    return E.feature_group_occurrence(_runs(spark, root), _sets(spark, root))


def size_outcome_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson and Spearman correlation of subset size with seven outcomes."""
    return E.size_outcome_correlation(_runs(spark, root))


def efficiency_vs_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Training and prediction time saved per subset size against the baseline."""
    return E.efficiency_vs_baseline(_runs(spark, root))


def extremes_by_size(spark: SparkSession, root: str) -> DataFrame:
    """Best-mean, most stable and smallest beating size, and the most frequent feature."""
    runs, sets = _runs(spark, root), _sets(spark, root)
    return E.extremes_by_size(E.feature_count_summary(runs), E.classify_vs_reference(runs),
                              E.feature_frequency(runs, sets))


def validate_experiment_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Input checks per study before analysis."""
    store = TableStore(spark, root)
    known = flow_stat_columns(store.flows())
    return E.validate_experiment_inputs(store.experiment_runs(ok_only=False), store.read(EXPERIMENT_FEATURES), known)


def verify_stored_results(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose stored rows break a rule that later stages rely on, and how often."""
    store = TableStore(spark, root)
    return stored_results.rule_violations(store.experiment_runs(ok_only=False), store.experiment_features(), store.cv_trials(),
                                          model_features(store.flows()))


def analyze_random_experiments(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """Whole analysis of each study's random-subset experiments.

    Studies failing the input checks are left out of every table and get a
    summary row with ``valid`` false. The description, size summary,
    frequency, enrichment, outcome, ranking and overlap tables of the valid
    studies are written under ``report_dir`` (default: a folder in the
    shared checkpoint location); the summary is built from written tables.
    """
    report_dir = report_dir or root_path(spark, root, f"experiment_analysis/{uuid.uuid4().hex}")
    checks = validate_experiment_inputs(spark, root)

    def put(name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(report_dir, name)
        write_table(df, path)
        return spark.read.parquet(path)

    checks = put("input_checks", checks)
    valid = checks.where("valid").select("study_id")
    runs = _runs(spark, root).join(valid, "study_id", "left_semi")
    sets = _sets(spark, root)
    put("metric_description", E.describe_metrics(runs))
    put("metric_description_by_size", E.describe_metrics(runs, by_size=True))
    summary = put("feature_count_summary", E.feature_count_summary(runs))
    classified = put("classification", E.classify_vs_reference(runs))
    freq = put("feature_frequency", E.feature_frequency(runs, sets))
    put("feature_enrichment", E.feature_enrichment(classified, sets))
    put("feature_outcome", E.feature_outcome(runs, sets))
    put("ranked_runs", E.ranked_random_runs(runs))
    put("feature_overlap", E.feature_overlap_pairs(runs, sets))
    best = put("best_by_metric", E.best_random_by_metric(runs)).where(F.col("criterion") == "f1")
    extremes = E.extremes_by_size(summary, classified, freq)

    rand = E.random_runs(runs).groupBy("study_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("random_runs"), F.avg("f1_score").alias("mean_f1"))
    beats = classified.groupBy("study_id").agg(
        F.count(F.when(F.col("beats_baseline"), 1)).cast("bigint").alias("beat_baseline_runs"),
        F.count(F.when(F.col("beats_top10"), 1)).cast("bigint").alias("beat_top10_runs"))
    out = (checks.select("study_id", "valid")
           .join(rand, "study_id", "left")
           .join(best.select("study_id", F.col("experiment").alias("best_experiment"),
                             F.col("value").alias("best_f1")), "study_id", "left")
           .join(beats, "study_id", "left")
           .join(extremes.select("study_id", "smallest_beating_size", "most_frequent_feature"), "study_id", "left"))
    cols = ["random_runs", "best_experiment", "best_f1", "mean_f1", "beat_baseline_runs", "beat_top10_runs",
            "smallest_beating_size", "most_frequent_feature"]
    return out.select("study_id", "valid", *[F.when(F.col("valid"), F.col(c)).alias(c) for c in cols])
