"""Registry and monitoring figures on constant, missing and undecided values; all rows are made up."""

from __future__ import annotations

from flowsieve.operators import experiments as E


def test_extremes_ignore_sizes_without_scores(spark):
    summary = spark.createDataFrame([("s", 5, None, None), ("s", 8, 0.9, 0.1)],
                                    "study_id string, feature_count int, f1_mean double, f1_std double")
    classified = spark.createDataFrame([], "study_id string, feature_count int, beats_baseline boolean")
    frequency = spark.createDataFrame([("s", "a", 1)], "study_id string, feature string, rank int")
    assert E.extremes_by_size(summary, classified, frequency).first().best_mean_f1_size == 8


def test_constant_outcome_has_no_correlation(spark):
    outcomes = {c: 0.5 for c in E.SIZE_OUTCOMES}
    rows = [{"study_id": "s", "run_id": i, "method": "random", "experiment": f"Random_{n}_01", "status": "ok", "feature_count": n, **outcomes}
            for i, n in enumerate((5, 8, 10))]
    found = E.size_outcome_correlation(spark.createDataFrame(rows)).collect()
    assert found and all(r.pearson is None and r.spearman is None and r.runs == 3 for r in found)
