"""Jobs over stored cross-validation and random-search scores (cv_trials)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsieve.operators import tuning as T
from flowsieve.sources.tables import TableStore


def _trials(spark: SparkSession, root: str) -> DataFrame:
    return TableStore(spark, root).cv_trials()


def cv_fold_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample std of the five-fold scores with default settings."""
    return T.fold_summary(_trials(spark, root))


def best_and_most_stable_subset(spark: SparkSession, root: str) -> DataFrame:
    """Per study the subset with the best mean CV F1 and the most stable one."""
    return T.best_and_most_stable(T.fold_summary(_trials(spark, root)))


def rank_search_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Top ten random-search candidates per study and subset."""
    return T.rank_candidates(_trials(spark, root))


def decide_final_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Keep Top-10, Random-12 or both by tuned CV F1."""
    return T.decide_candidates(T.rank_candidates(_trials(spark, root)))


def validate_search_plan(spark: SparkSession, root: str) -> DataFrame:
    """Grid, repetition and completeness checks of each random search."""
    return T.validate_search_plan(_trials(spark, root))
