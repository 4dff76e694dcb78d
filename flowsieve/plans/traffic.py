"""Jobs on the traffic itself: attacks, defences, and whether the testing split is a fair test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.operators import traffic
from flowsieve.plans import preprocessing
from flowsieve.sources.tables import TableStore


def attack_incidents(spark: SparkSession, root: str) -> DataFrame:
    """When each attack on a destination began and ended, how large it was, and from how many sources."""
    columns = ["timestamp", "label", "destination_ip", "source_ip", "total_fwd_packets", "total_backward_packets"]
    return traffic.attack_incidents(TableStore(spark, root).merged_flows(columns))


def attack_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Coordinated attacks: attack flows that share attackers or victims, however many destinations they hit."""
    return traffic.attack_campaigns(TableStore(spark, root).merged_flows(["timestamp", "label", "destination_ip", "source_ip"]))


def incident_detection_delay(spark: SparkSession, root: str) -> DataFrame:
    """How soon each detector noticed each attack on a destination, and which attacks it missed."""
    store = TableStore(spark, root)
    return traffic.detection_delay(store.merged_flows(["timestamp", "label", "destination_ip"]), store.detector_scores(), store.detectors()).select(
        "destination_ip", "started_at", "detector", "flows", "scored_flows", "flagged_flows", "first_alert_at", "delay_seconds")


def source_block_plan(spark: SparkSession, root: str) -> DataFrame:
    """Which sources to block first, how much attack traffic that stops, and how much benign traffic it costs."""
    return traffic.source_block_plan(TableStore(spark, root).merged_flows(["label", "source_ip"]))


def train_test_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many testing flows of each kind of traffic have an identical twin among the training flows."""
    return traffic.train_test_overlap(preprocessing.preprocess_flows(spark, root), preprocessing.feature_list(spark, root))


def feature_shift_by_split(spark: SparkSession, root: str) -> DataFrame:
    """How far the testing values of each model feature have drifted from its training values."""
    features = preprocessing.feature_list(spark, root)
    rows = preprocessing.store_rows(spark, root, features).where(F.col("split").isNotNull())
    return traffic.feature_shift(rows, features)
