"""Traffic reports, column rules and schema checks on small tables made up for these tests."""

from __future__ import annotations

import os
import random
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from flowsieve.operators import experiments, preprocess, traffic

NAN, INF = float("nan"), float("inf")


def test_feature_shift_equals_a_plain_comparison_of_shares(spark):
    training, testing = [1.0, 2.0, 2.0, NAN, 5.0, -0.0], [2.0, 3.0, INF, 0.0]
    rows = [("training", v, 1.0, v) for v in training] + [("testing", v, 2.0, None) for v in testing] + [("testing", None, 2.0, None)]
    found = {r.feature: r for r in traffic.feature_shift(spark.createDataFrame(rows, "split string, a double, b double, c double"), ["a", "b", "c"]).collect()}
    a, b = [1, 2, 2, 5, 0], [2, 3, 0]
    expected = max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in a + b)
    assert (found["a"].training_values, found["a"].testing_values) == (5, 3) and found["a"].shift == pytest.approx(expected)
    assert found["b"]["shift"] == 1 and (found["c"].testing_values, found["c"]["shift"]) == (0, None)


def test_overlap_counts_twins_and_contradictions(spark):
    rows = [("training", "Benign", 0, 1.0, 0.0), ("training", "Syn", 1, 1.0, 0.0), ("training", "Syn", 1, 2.0, 2.0),
            ("testing", " benign", 0, 1.0, -0.0), ("testing", "Benign", 0, 3.0, 0.0), ("testing", "SYN", 1, 2.0, 2.0), ("testing", None, 1, 9.0, 9.0)]
    table = spark.createDataFrame(rows, "split string, label string, Label_binary int, a double, b double")
    found = {r.traffic: tuple(r)[1:] for r in traffic.train_test_overlap(table, ["a", "b"]).collect()}
    assert found == {"benign": (2, 1, 1, 0.5), "syn": (1, 1, 0, 1.0), None: (1, 0, 0, 0.0)}


def test_groups_without_features_still_overlap(spark):
    run = {"study_id": "s", "run_id": 1, "method": "random", "experiment": "Random_5_01", "feature_count": 5, "f1_score": 0.5, "roc_auc": 0.5,
           "recall": 0.5, "precision": 0.5, "false_negatives": 1, "false_positives": 1}
    sets = spark.createDataFrame([(1, "a")], "run_id long, feature string")
    found = {(r.group_a, r.group_b): r for r in experiments.feature_overlap_pairs(spark.createDataFrame([run]), sets).collect()}
    top = experiments.IMPORTANCE_GROUP
    assert len(found) == 36 and found[top, top].jaccard == 0 and found["top_10_by_f1", "top_10_by_recall"].overlap_features == "a"


def test_testing_rows_are_filled_with_given_medians(spark):
    rows = spark.createDataFrame([(1, 3, NAN), (2, None, INF), (3, 4, -1.5)], "flow_uid long, a int, b double")
    found = preprocess.impute_clean(rows, ["a", "b"], {"a": 7.5, "b": 0.25}, keep=["flow_uid"]).orderBy("flow_uid").collect()
    assert [tuple(r) for r in found] == [(1, 3.0, 0.25), (2, 7.5, 0.25), (3, 4.0, -1.5)]


def test_campaigns_equal_a_comparison_of_all_pairs(spark):
    draw, begin = random.Random(7), datetime(2026, 3, 2, tzinfo=timezone.utc)
    rows = [(uid, begin + timedelta(seconds=draw.randrange(9_000)), draw.choice(["Syn", " benign", None]),
             f"s{draw.randrange(40)}", f"d{draw.randrange(40)}") for uid in range(1, 301)]
    rows += [(401, begin, "Syn", "s", "d1x"), (402, begin + timedelta(seconds=300), "Syn", "s", "d2x"),
             (403, begin + timedelta(seconds=600, microseconds=1), "Syn", "s", "d3x"), (404, None, "Syn", "s", "d1x")]
    table = spark.createDataFrame(rows, "flow_uid long, timestamp timestamp, label string, source_ip string, destination_ip string")
    found = {r.campaign_id: (r.flows, r.sources, r.destinations) for r in traffic.attack_campaigns(table).collect()}
    turned = traffic.attack_campaigns(table.select("flow_uid", "timestamp", "label", F.col("source_ip").alias("destination_ip"),
                                                   F.col("destination_ip").alias("source_ip")))
    attacks = [r for r in rows if r[1] and r[2] != " benign"]
    campaign = {r[0]: r[0] for r in attacks}
    for _ in attacks:
        before = dict(campaign)
        for a in attacks:
            for b in attacks:
                if (a[3] == b[3] or a[4] == b[4]) and abs(a[1] - b[1]) <= timedelta(minutes=5):
                    campaign[a[0]] = min(campaign[a[0]], campaign[b[0]])
        if campaign == before:
            break
    members = {c: [r for r in attacks if campaign[r[0]] == c] for c in set(campaign.values())}
    assert found == {c: (len(m), len({r[3] for r in m}), len({r[4] for r in m})) for c, m in members.items()}
    assert found[401] == (2, 1, 2) and found[403] == (1, 1, 1) and len(found) > 10
    assert {r.campaign_id: (r.flows, r.destinations, r.sources) for r in turned.collect()} == found
