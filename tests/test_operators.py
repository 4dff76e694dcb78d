"""Operators checked against brute-force computations on small frames built here.

Each frame includes awkward rows: ties, nulls, NaN and infinite values,
single-row groups and skewed classes.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from flowsieve.functions import expressions as X
from flowsieve.operators import experiments as E
from flowsieve.operators import metrics as M
from flowsieve.operators import preprocess as P

INF = float("inf")
NAN = float("nan")


# -- ranking metrics ---------------------------------------------------------------

SCORED = [
    # (group, label, score): ties across classes, a null score, a group with one class
    ("a", 1, 0.9), ("a", 0, 0.9), ("a", 1, 0.7), ("a", 0, 0.2), ("a", 0, 0.2), ("a", 1, 0.2),
    ("a", 0, None), ("a", 1, 0.95), ("a", 0, 0.05),
    ("b", 1, 0.5), ("b", 1, 0.4),
    ("c", 0, 0.3), ("c", 1, 0.3),
]


def _brute_auc(rows):
    pos = [s for _, y, s in rows if y == 1 and s is not None]
    neg = [s for _, y, s in rows if y == 0 and s is not None]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_roc_auc_matches_pairwise_count(spark):
    df = spark.createDataFrame(SCORED, "g string, label int, score double")
    got = {r["g"]: r["roc_auc"] for r in M.roc_auc(df, ["g"], "label", "score").collect()}
    for g in ("a", "b", "c"):
        want = _brute_auc([r for r in SCORED if r[0] == g])
        if want is None:
            assert got[g] is None
        else:
            assert got[g] == pytest.approx(want, abs=1e-12)


def test_threshold_sweep_matches_direct_counts(spark):
    df = spark.createDataFrame(SCORED, "g string, label int, score double")
    got = {(r["g"], r["threshold"]): r for r in M.threshold_sweep(df, ["g"], "label", "score").collect()}
    for g in ("a", "b", "c"):
        rows = [(y, s) for gg, y, s in SCORED if gg == g and s is not None]
        for t in {s for _, s in rows}:
            tp = sum(1 for y, s in rows if s >= t and y == 1)
            fp = sum(1 for y, s in rows if s >= t and y == 0)
            fn = sum(1 for y, s in rows if s < t and y == 1)
            r = got[(g, t)]
            assert (r["tp"], r["fp"], r["fn"]) == (tp, fp, fn)
            prec = tp / (tp + fp) if tp + fp else None
            rec = tp / (tp + fn) if tp + fn else None
            assert r["precision"] == (None if prec is None else pytest.approx(prec))
            assert r["recall"] == (None if rec is None else pytest.approx(rec))
    assert len(got) == len({(g, s) for g, _, s in SCORED if s is not None})


def test_prefix_sums_across_many_score_ranges(spark):
    rng = np.random.default_rng(11)
    n = 4000
    groups = rng.choice(["hot", "cold"], size=n, p=[0.9, 0.1])
    scores = np.round(rng.beta(5, 1, size=n), 3)     # many ties, bunched near 1
    labels = (rng.random(n) < scores).astype(int)
    rows = [(str(g), int(y), float(sc)) for g, y, sc in zip(groups, labels, scores)]
    df = spark.createDataFrame(rows, "g string, label int, score double").repartition(6)
    hist = M.score_histogram(df, ["g"], "label", "score")
    got = M.prefix_below(hist, ["g"], "score", ["pos", "neg"], ranges=16).collect()
    assert len(got) == hist.count()
    for r in got:
        sel = groups == r["g"]
        below = sel & (scores < r["score"])
        assert r["pos_below"] == int((labels[below] == 1).sum())
        assert r["neg_below"] == int((labels[below] == 0).sum())
        assert r["pos_total"] == int((labels[sel] == 1).sum())
    auc = {r["g"]: r["roc_auc"] for r in M.roc_auc(df, ["g"], "label", "score").collect()}
    for g in ("hot", "cold"):
        want = _brute_auc([r for r in rows if r[0] == g])
        assert auc[g] == pytest.approx(want, abs=1e-12)


def test_nearest_rank_quantiles_match_sorted_values(spark):
    rng = np.random.default_rng(5)
    n = 3000
    groups = rng.choice(["big", "small"], size=n, p=[0.95, 0.05])
    values = np.round(rng.exponential(30.0, size=n), 1) - 5.0     # ties and negative values
    rows = [(str(g), float(v)) for g, v in zip(groups, values)] + [("big", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r["g"]: r for r in M.nearest_rank_quantiles(df, ["g"], "v", {"p50": 0.5, "p95": 0.95}).collect()}
    for g in ("big", "small"):
        vals = np.sort(values[groups == g])
        assert got[g]["rows"] == len(vals)
        for name, p in (("p50", 0.5), ("p95", 0.95)):
            idx = math.ceil(p * len(vals)) - 1
            assert got[g][name] == vals[idx]


def test_confusion_rates_keep_zero_cells(spark):
    rows = [("x", 0, 0), ("x", 0, 0), ("y", 1, 1)]
    df = spark.createDataFrame(rows, "g string, label int, prediction int")
    out = {r["g"]: r for r in M.rates_from_counts(M.confusion_counts(df, ["g"])).collect()}
    assert (out["x"]["true_negatives"], out["x"]["true_positives"]) == (2, 0)
    assert out["x"]["precision"] == 0.0 and out["x"]["false_negative_rate"] is None
    assert out["y"]["f1_score"] == 1.0 and out["y"]["false_positive_rate"] is None


# -- folds ---------------------------------------------------------------------------

def _fold_frame(spark, n_benign=997, n_attack=58, parts=7):
    rows = [(f"uid-{i:05d}", 0) for i in range(n_benign)] + [(f"att-{i:04d}", 1) for i in range(n_attack)]
    return spark.createDataFrame(rows, "flow_uid string, Label_binary int").repartition(parts)


# -- correlation -----------------------------------------------------------------------


# -- medians -----------------------------------------------------------------------

def test_training_medians_skip_non_finite_values(spark):
    rows = [(1.0, INF, None), (2.0, 3.0, NAN), (10.0, -INF, None), (4.0, 5.0, None), (NAN, 7.0, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {r["feature"]: r for r in P.training_medians(df, ["a", "b", "c"]).collect()}
    assert got["a"]["median"] == pytest.approx(3.0) and got["a"]["finite_values"] == 4
    assert got["b"]["median"] == pytest.approx(5.0) and got["b"]["finite_values"] == 3
    assert got["c"]["median"] == 0.0 and got["c"]["finite_values"] == 0


def test_approx_medians_are_observed_values_near_the_middle(spark):
    values = [float(v) for v in range(1, 2002)]
    df = spark.createDataFrame([(v,) for v in values] + [(INF,), (NAN,)], "a double")
    r = P.approx_training_medians(df, ["a"]).first()
    assert r["median"] in values and abs(r["median"] - 1001.0) <= 2001 / 100
    assert r["finite_values"] == 2001


# -- random subsets ------------------------------------------------------------------


# -- experiment registry ---------------------------------------------------------------

RUN_SCHEMA = ("run_id bigint, study_id string, experiment string, method string, feature_count int, "
              "status string, f1_score double, recall double, roc_auc double, accuracy double, "
              "precision double, false_negatives bigint, false_positives bigint, "
              "training_time_seconds double, test_prediction_time_seconds double")


def _runs(spark):
    rows = [
        (1, "S1", "Baseline_65", "baseline", 65, "ok", 0.980, 0.97, 0.99, 0.98, 0.98, 10, 5, 10.0, 1.0),
        (2, "S1", "Top_10", "importance_topk", 10, "ok", 0.985, 0.98, 0.99, 0.98, 0.98, 8, 5, 3.0, 0.5),
        (3, "S1", "Random_5_01", "random", 5, "ok", 0.990, 0.99, 0.99, 0.99, 0.99, 4, 2, 1.0, 0.2),
        (4, "S1", "Random_5_02", "random", 5, "ok", 0.98005, 0.97, 0.98, 0.98, 0.98, 9, 6, 1.5, 0.3),
        (5, "S1", "Random_8_01", "random", 8, "ok", 0.970, 0.96, 0.97, 0.97, 0.97, 12, 7, 2.0, 0.3),
        (6, "S1", "Random_8_02", "random", 8, "ok", None, None, None, None, None, None, None, None, None),
        # a study without a Top_10 run is not classified
        (7, "S2", "Baseline_65", "baseline", 65, "ok", 0.95, 0.9, 0.9, 0.9, 0.9, 1, 1, 1.0, 1.0),
        (8, "S2", "Random_5_01", "random", 5, "ok", 0.96, 0.9, 0.9, 0.9, 0.9, 1, 1, 1.0, 1.0),
    ]
    return spark.createDataFrame(rows, RUN_SCHEMA)


def test_classify_vs_reference_uses_margin_and_strict_wins(spark):
    out = {r["experiment"]: r for r in E.classify_vs_reference(_runs(spark)).collect()}
    assert set(out) == {"Random_5_01", "Random_5_02", "Random_8_01", "Random_8_02"}
    assert out["Random_5_01"]["status_vs_baseline"] == "Better" and out["Random_5_01"]["beats_top10"]
    near = out["Random_5_02"]
    assert near["status_vs_baseline"] == "Approximately equal" and near["beats_baseline"]
    assert out["Random_8_01"]["status_vs_top10"] == "Worse"
    assert out["Random_8_02"]["beats_baseline"] is False


def test_success_counts_fill_every_planned_size(spark):
    counts = {r["feature_count"]: r for r in
              E.success_counts_by_size(E.classify_vs_reference(_runs(spark))).collect()}
    assert sorted(counts) == [5, 8, 10, 12, 15, 20, 30]
    assert (counts[5]["runs"], counts[5]["beat_baseline"], counts[5]["beat_top10"]) == (2, 2, 1)
    assert (counts[8]["runs"], counts[8]["beat_baseline"]) == (2, 0)
    assert counts[30]["runs"] == 0


def test_describe_metrics_median_of_even_count_and_single_run_std(spark):
    out = {r["metric"]: r for r in E.describe_metrics(_runs(spark)).where("study_id = 'S1'").collect()}
    f1 = sorted([0.990, 0.98005, 0.970])
    assert out["f1_score"]["runs"] == 3 and out["f1_score"]["median"] == pytest.approx(f1[1])
    assert out["f1_score"]["std"] == pytest.approx(float(np.std(f1, ddof=1)))
    one = {r["metric"]: r for r in E.describe_metrics(_runs(spark)).where("study_id = 'S2'").collect()}
    assert one["f1_score"]["std"] is None
    by_size = {(r["feature_count"], r["metric"]): r for r in
               E.describe_metrics(_runs(spark), by_size=True).where("study_id = 'S1'").collect()}
    assert by_size[(5, "recall")]["median"] == pytest.approx((0.99 + 0.97) / 2)


def test_size_outcome_correlation_matches_numpy(spark):
    out = {r["outcome"]: r for r in E.size_outcome_correlation(_runs(spark)).where("study_id = 'S1'").collect()}
    sizes = np.array([5, 5, 8], dtype=float)
    f1 = np.array([0.990, 0.98005, 0.970])
    r = out["f1_score"]
    assert r["pearson"] == pytest.approx(float(np.corrcoef(sizes, f1)[0, 1]))
    assert math.isfinite(r["spearman"])


# -- cells ----------------------------------------------------------------------------

def test_cells_keep_their_column_and_lose_non_finite_values(spark):
    df = spark.createDataFrame([("f", 1, 2.5, None), ("g", None, INF, NAN), (None, 3, -INF, 4.0)], "file string, `a b` int, x double, `q``r` double")
    got = {tuple(r) for r in X.finite_cells(df, ["a b", "x", "q`r"], ["file"]).collect()}
    assert got == {("f", 1, "a b", 1.0), ("f", 2, "x", 2.5), ("f", 3, "q`r", None), ("g", 1, "a b", None), ("g", 2, "x", None), ("g", 3, "q`r", None),
                   (None, 1, "a b", 3.0), (None, 2, "x", None), (None, 3, "q`r", 4.0)}
    counts, = P.bad_cell_counts(df, ["a b", "x", "q`r"], []).collect()
    assert tuple(counts) == (3, 3, 1, 1)
