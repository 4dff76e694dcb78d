"""Stored tables and model jobs: what is finished is used again, what is not is made anew."""

from __future__ import annotations

import os
import tempfile

import pytest

from flowsieve.functions.columns import REQUIRED_FEATURES
from flowsieve.plans import preprocessing
from flowsieve.session import artifact_path, table_ready


def test_new_deliveries_and_interrupted_tables(spark):
    root = tempfile.mkdtemp(prefix="flowsieve-deliveries-")
    for name in ("flows", "flows_late"):
        spark.range(3).write.parquet(os.path.join(root, f"{name}.parquet"))
    before = artifact_path(spark, root, "table")
    assert before == artifact_path(spark, root, "table")
    os.makedirs(before)
    assert not table_ready(spark, before)
    spark.range(1).write.mode("overwrite").parquet(before)
    assert table_ready(spark, before)
    spark.range(1).write.mode("append").parquet(os.path.join(root, "flows_late.parquet"))
    assert artifact_path(spark, root, "table") != before


@pytest.fixture
def flows(spark):
    """Rows whose class follows from the first feature, in five folds."""
    rows = [(i, i % 2, i % 5 + 1, float(i % 2 * 10 + i % 3), float(i % 7)) for i in range(200)]
    return spark.createDataFrame(rows, "flow_uid long, Label_binary int, fold int, a double, b double")


def test_code_for_wide_rows_stays_small_enough_to_compile(spark, tmp_path):
    limit = "spark.sql.codegen.hugeMethodLimit"
    spark.conf.set(limit, 65535)
    spark.range(1).selectExpr(*[f"CAST(id AS DOUBLE) AS `{c}`" for c in REQUIRED_FEATURES]).write.parquet(str(tmp_path / "flows.parquet"))
    preprocessing.feature_list(spark, str(tmp_path))
    assert int(spark.conf.get(limit)) == 8000
    spark.conf.set(limit, 4000)
    preprocessing.feature_list(spark, str(tmp_path))
    assert int(spark.conf.get(limit)) == 4000
    spark.conf.unset(limit)
