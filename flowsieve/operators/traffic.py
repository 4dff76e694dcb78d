"""Attack incidents and campaigns, defences against them, and how testing traffic relates to training traffic."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions import expressions as X
from flowsieve.functions.columns import TARGET_COLUMN
from flowsieve.operators.components import components
from flowsieve.operators.metrics import prefix_below
from flowsieve.operators.ranking import running_sums
from flowsieve.session import scratch_path

#: A longer pause between two attack flows on a destination starts a new incident.
PAUSE_SECONDS = 300


def _attacks(flows: DataFrame) -> DataFrame:
    """Attack flows with a timestamp, and the ``slot`` of the pause's length that each lies in.

    Flows of one address within one slot always belong together. So they are
    combined by slot first, and only the slots of an address are put in order:
    their number follows the time span, not the traffic."""
    attacks = flows.where(F.col("timestamp").isNotNull() & (X.label_binary("label") == 1))
    return attacks.withColumn("slot", F.floor(F.unix_micros("timestamp") / (PAUSE_SECONDS * 1_000_000)))


def _chains(parts: DataFrame, address: str) -> DataFrame:
    """Per address and slot: when the chain of flows without a long pause that
    the slot belongs to began, and ``leader``, the chain's smallest flow_uid.

    ``parts`` has ``first``, ``last`` (timestamps) and ``least_uid`` of groups of flows of one slot."""
    slots = parts.groupBy(address, "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.min("least_uid").alias("least_uid"))
    in_order = Window.partitionBy(address).orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = slots.withColumn("start", F.when(pause.isNull() | (pause > PAUSE_SECONDS * 1_000_000), F.col("first")))
    starts = starts.withColumn("started_at", F.last("start", ignorenulls=True).over(in_order))
    return starts.select(address, "slot", "started_at", F.min("least_uid").over(Window.partitionBy(address, "started_at")).alias("leader"))


def _span() -> list[Column]:
    """What :func:`_chains` needs to know of a group of flows, and their number."""
    return [F.count(F.lit(1)).alias("flows"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.min("flow_uid").alias("least_uid")]


def attack_incidents(flows: DataFrame) -> DataFrame:
    """Attack flows on one destination, joined into incidents without long pauses."""
    parts = _attacks(flows).groupBy("destination_ip", "slot", "source_ip", X.clean_label("label").alias("attack")).agg(
        *_span(), F.sum(F.col("total_fwd_packets").cast("bigint") + F.col("total_backward_packets")).alias("packets"))
    return parts.join(_chains(parts, "destination_ip"), ["destination_ip", "slot"]).groupBy("destination_ip", "started_at").agg(
        F.max("last").alias("last_flow_at"), F.sum("flows").alias("flows"), F.count_distinct("source_ip").alias("sources"),
        F.sum("packets").alias("packets"), F.array_sort(F.collect_set("attack")).alias("attacks"))


def attack_campaigns(flows: DataFrame) -> DataFrame:
    """Attack flows that share a source or a destination within the pause's
    length, directly or through other flows, joined into campaigns.

    Flows of one destination without a long pause form a chain, and so do
    those of one source. Each flow ties two chains together, so campaigns are
    the connected components of chains, which are far fewer than pairs of flows."""
    spark = flows.sparkSession
    path = scratch_path(spark, f"attacks-{uuid.uuid4().hex}")
    _attacks(flows).groupBy("destination_ip", "source_ip", "slot").agg(*_span()).write.parquet(path)
    parts = spark.read.parquet(path)
    tied = parts
    for address, chain in (("destination_ip", "victim"), ("source_ip", "attacker")):
        tied = tied.join(_chains(parts, address).select(address, "slot", F.col("leader").alias(chain)), [address, "slot"])
    found = components(tied.select("victim", "attacker"))
    return (tied.join(found, F.col("victim") == F.col("node"), "left")
            .groupBy(F.coalesce("component", "victim").alias("campaign_id")).agg(
                F.min("first").alias("started_at"), F.max("last").alias("last_flow_at"), F.sum("flows").alias("flows"),
                F.count_distinct("source_ip").alias("sources"), F.count_distinct("destination_ip").alias("destinations")))


def detection_delay(flows: DataFrame, scores: DataFrame, detectors: DataFrame) -> DataFrame:
    """Per incident and detector: how many of its flows were scored and
    flagged, and how long after its start the first alert came.

    Scores are reduced to one row per flow, then per slot, before they meet
    the incidents, so a long attack on one destination isn't one task."""
    attacks = _attacks(flows)
    parts = attacks.groupBy("destination_ip", "slot").agg(*_span())
    chains = _chains(parts, "destination_ip").drop("leader")
    incidents = parts.join(chains, ["destination_ip", "slot"]).groupBy("destination_ip", "started_at").agg(F.sum("flows").alias("flows"))
    alert = F.when(F.col("predicted") == 1, F.col("scored_at"))
    seen = scores.where(F.col("predicted").isNotNull()).groupBy("flow_uid", "detector").agg(
        F.max((F.col("predicted") == 1).cast("int")).alias("flagged"), F.min(alert).alias("alert_at"))
    by_slot = (seen.join(attacks.select("flow_uid", "destination_ip", "slot"), "flow_uid").groupBy("destination_ip", "slot", "detector")
               .agg(F.count(F.lit(1)).alias("scored"), F.sum("flagged").alias("flagged"), F.min("alert_at").alias("alert_at")))
    found = by_slot.join(chains, ["destination_ip", "slot"]).groupBy("destination_ip", "started_at", "detector").agg(
        F.sum("scored").alias("scored_flows"), F.sum("flagged").alias("flagged_flows"), F.min("alert_at").alias("first_alert_at"))
    # The result has a row for each incident and registered detector, seen or not.
    return (incidents.crossJoin(detectors.select("detector").distinct())
            .join(found, ["destination_ip", "started_at", "detector"], "left")
            .fillna(0, ["scored_flows", "flagged_flows"])
            .withColumn("delay_seconds", (F.unix_micros("first_alert_at") - F.unix_micros("started_at")) / F.lit(1e6)))


def source_block_plan(flows: DataFrame) -> DataFrame:
    """Attacking sources in the order in which to block them, with the shares
    of all attack and benign flows that are stopped by then."""
    attack = X.label_binary("label") == 1
    sources = flows.groupBy("source_ip").agg(X.count_if(attack).alias("attack_flows"), X.count_if(~attack).alias("benign_flows"))
    # Sources without attacks come last: they count in the totals only.
    order = [F.desc("attack_flows"), F.asc("benign_flows"), F.asc("source_ip")]
    return running_sums(sources, order, ["attack_flows", "benign_flows"]).where("attack_flows > 0").select(
        "position", "source_ip", "attack_flows", "benign_flows",
        X.safe_div("attack_flows_so_far", "attack_flows_total", None).alias("attack_stopped"),
        X.safe_div("benign_flows_so_far", "benign_flows_total", None).alias("benign_lost"))


def train_test_overlap(clean: DataFrame, features: list[str]) -> DataFrame:
    """Testing flows per kind of traffic that equal a training flow in all
    features, and those that equal one of the other class.

    Flows are compared by a 128-bit hash of their features. Equal ones are
    counted before the join, so a pattern that fills half of the traffic is
    one row on either side."""
    values = [F.col(c) + F.lit(0.0) for c in features]  # makes -0.0 equal 0.0
    keyed = clean.select("split", "label", TARGET_COLUMN, F.xxhash64(*values).alias("k1"), F.xxhash64(F.lit(1), *values).alias("k2"))
    training = keyed.where("split = 'training'").groupBy("k1", "k2").agg(
        F.min(TARGET_COLUMN).alias("least"), F.max(TARGET_COLUMN).alias("greatest"))
    testing = (keyed.where("split = 'testing'").groupBy("k1", "k2", TARGET_COLUMN, X.clean_label("label").alias("traffic"))
               .agg(F.count(F.lit(1)).alias("n")))
    seen = F.col("least").isNotNull()
    other = seen & ((F.col("least") != F.col(TARGET_COLUMN)) | (F.col("greatest") != F.col(TARGET_COLUMN)))
    return testing.join(training, ["k1", "k2"], "left").groupBy("traffic").agg(
        F.sum("n").alias("testing_flows"), F.sum(F.when(seen, F.col("n")).otherwise(0)).alias("seen_flows"),
        F.sum(F.when(other, F.col("n")).otherwise(0)).alias("contradicted_flows")
    ).withColumn("seen_share", F.col("seen_flows") / F.col("testing_flows"))


def feature_shift(flows: DataFrame, features: list[str]) -> DataFrame:
    """Per feature the greatest distance between the distributions of its
    finite training and testing values (the Kolmogorov-Smirnov statistic).

    Exact, from one count per distinct value and running sums that are split
    over ranges of values."""
    values = X.finite_cells(flows, features, ["split"]).where("value IS NOT NULL")
    counts = values.groupBy("column", (F.col("value") + F.lit(0.0)).alias("value")).agg(
        X.count_if(F.col("split") == "training").alias("training"), X.count_if(F.col("split") == "testing").alias("testing"))
    sums = prefix_below(counts, ["column"], "value", ["training", "testing"])

    def share(split: str):
        return X.safe_div(F.col(f"{split}_below") + F.col(split), F.col(f"{split}_total"), None)

    shift = sums.groupBy("column").agg(
        F.max("training_total").alias("training_values"), F.max("testing_total").alias("testing_values"),
        F.max(F.abs(share("training") - share("testing"))).alias("shift"))
    named = flows.sparkSession.createDataFrame([(c,) for c in features], "feature string")
    return named.join(shift.withColumnRenamed("column", "feature"), "feature", "left").fillna(0, ["training_values", "testing_values"])
