"""Reading the flow store and its companion tables.

All tables live as Parquet under one root folder (``<root>/<name>.parquet``).
Readers here only declare scans and the de-duplication rules each table
promises; Catalyst prunes columns and pushes filters into the scans.

De-duplication keys: a flow record re-delivered twice is an exact copy with
the same ``flow_uid``; likewise ``score_id``, ``run_id`` and ``trial_id`` for
the score, experiment and CV tables. ``dropDuplicates`` on the key therefore
keeps exactly one of equal copies and costs one hash shuffle on that key,
which later joins and aggregations on the same key reuse.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions import expressions as X
from flowsieve.functions.columns import union_widened

FLOWS = "flows"
FLOWS_LATE = "flows_late"
FLOWS_LAB = "flows_lab"
DETECTOR_SCORES = "detector_scores"
DETECTORS = "detectors"
EXPERIMENT_RUNS = "experiment_runs"
EXPERIMENT_FEATURES = "experiment_features"
CV_TRIALS = "cv_trials"


class TableStore:
    """Named Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    # -- flows ---------------------------------------------------------------
    def flows(self) -> DataFrame:
        """Raw flow records as delivered (repeats included)."""
        return self.read(FLOWS)

    def flows_late(self) -> DataFrame:
        return self.read(FLOWS_LATE)

    def flows_lab(self) -> DataFrame:
        """Traffic replays of the lab collector, with its own record numbers."""
        return self.read(FLOWS_LAB)

    def merged_flows(self, columns: list[str] | None = None, split: str | None = None) -> DataFrame:
        """flows and flows_late as one table, a flow_uid once, integer widths
        widened to the wider of the two deliveries.

        Re-delivered copies are equal, so which one survives does not
        matter; should two rows of one flow_uid ever differ, the first
        delivered wins: flows before flows_late, then file name and row
        position in the file (the Parquet row index, independent of how the
        files are split into tasks). Few records have copies, so rows are
        partitioned by flow_uid before they are compared, not combined
        first; later joins on flow_uid reuse the partitioning.

        ``columns`` restricts both scans before the union (flow_uid is always
        kept), so a job that needs three columns reads three columns.
        ``split`` keeps only training or testing rows, before the shuffle.
        """
        frames = []
        for rank, df in enumerate([self.flows(), self.flows_late()]):
            keep = list(df.columns) if columns is None else \
                ["flow_uid"] + [c for c in columns if c != "flow_uid"]
            if split:
                df = df.where(X.file_split("source_file") == split)
            frames.append(df.select(
                *keep,
                F.struct(F.lit(rank).alias("d"), F.col("_metadata.file_name").alias("f"),
                         F.col("_metadata.row_index").alias("r")).alias("_order")))
        merged = union_widened(frames)
        cols = [c for c in merged.columns if c not in ("flow_uid", "_order")]
        if not cols:
            return merged.select("flow_uid").distinct()
        first = merged.repartition("flow_uid").groupBy("flow_uid").agg(
            F.min_by(F.struct(*cols), F.col("_order")).alias("_row"))
        return first.select("flow_uid", *[F.col("_row")[c].alias(c) for c in cols])

    def labelled_flows(self, extra: list[str] | None = None) -> DataFrame:
        """(flow_uid, label, Label_binary, split, ...) for every distinct flow."""
        cols = ["label", "source_file"] + list(extra or [])
        return (self.merged_flows(cols)
                .withColumn("Label_binary", X.label_binary("label"))
                .withColumn("split", X.file_split("source_file")))

    # -- detector scores -------------------------------------------------------
    def detector_scores(self) -> DataFrame:
        """Scores, a score_id once. Copies are exact, so flow_uid is equal among
        copies: partitioning by flow_uid first makes the de-duplication and a
        later join on flow_uid share one shuffle."""
        return (self.read(DETECTOR_SCORES)
                .repartition("flow_uid")
                .dropDuplicates(["flow_uid", "score_id"]))

    def detectors(self) -> DataFrame:
        return self.read(DETECTORS)

    def scored_flows(self, require_decision: bool = True) -> DataFrame:
        """Scores joined to the flow label (inner: scores without a flow drop out).

        With ``require_decision`` rows with a null score or prediction are left out.
        """
        scores = self.detector_scores()
        if require_decision:
            scores = scores.where(F.col("score").isNotNull() & F.col("predicted").isNotNull())
        labels = self.merged_flows(["label"]).withColumn("Label_binary", X.label_binary("label"))
        return scores.join(labels, "flow_uid", "inner")

    # -- experiment registry ---------------------------------------------------
    def experiment_runs(self, ok_only: bool = True) -> DataFrame:
        """Runs, a run_id once; by default only status 'ok'."""
        runs = self.read(EXPERIMENT_RUNS).dropDuplicates(["run_id"])
        if ok_only:
            runs = runs.where(F.col("status") == "ok")
        return runs

    def experiment_features(self) -> DataFrame:
        """(run_id, position, feature_name, importance), exact repeats once."""
        return self.read(EXPERIMENT_FEATURES).dropDuplicates(["run_id", "position"])

    def cv_trials(self) -> DataFrame:
        """CV trial rows, a trial_id once."""
        return self.read(CV_TRIALS).dropDuplicates(["trial_id"])
