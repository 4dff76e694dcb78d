"""Folders of files: footers, type differences and the gate of the flow store, on files that the tests write."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from flowsieve.operators import files
from flowsieve.sources.files import read_footers
from flowsieve.streaming.gate import guard_store

STORE = "flow_uid long, protocol int, flow_duration double, label string"


def put(spark, folder, name, rows, schema) -> None:
    """Write rows as one Parquet file with the given name."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
    pq.write_table(pa.Table.from_pandas(spark.createDataFrame(rows, schema).toPandas(), preserve_index=False,
                                        schema=spark.createDataFrame([], schema).toArrow().schema), os.path.join(folder, name))


@pytest.fixture
def folder(spark, tmp_path):
    """Two fitting files, one with another column, and one of plain text, made up to be unreadable."""
    place = str(tmp_path / "in box")
    put(spark, place, "Syn-Training.parquet", [(1, 6, 2.0, "Syn"), (2, 6, None, None)], STORE)
    put(spark, place, "day 2/UDP+x.parquet", [(3, 17, 1.0, 5)], "flow_uid int, protocol long, flow_duration float, label int")
    put(spark, place, "Lab-testing.parquet", [("a", 1)], "protocol string, replay int")
    (tmp_path / "in box" / "Broken-training.parquet").write_text("no footer")
    return place


def test_inventory_has_a_row_for_every_file(spark, folder):
    got = {r.file_name: r for r in files.file_inventory(read_footers(spark, folder)).collect()}
    assert {name: (r.family, r.split, r.rows, r.columns, r.read_status) for name, r in got.items()} == {
        "Syn-Training.parquet": ("Syn", "training", 2, 4, "ok"),
        "UDP+x.parquet": ("UDP+x", "unknown", 1, 4, "ok"),
        "Lab-testing.parquet": ("Lab", "testing", 1, 2, "ok"),
        "Broken-training.parquet": ("Broken", "training", None, None, "error")}
    for name, row in got.items():
        path = os.path.join(folder, "day 2" if "UDP" in name else "", name)
        assert row.size_bytes == os.path.getsize(path) and (row.error is None) == (row.read_status == "ok")


def test_type_differences_name_the_files(spark, folder):
    report = files.schema_type_differences(read_footers(spark, folder), F.substring_index("path", "/", -1))
    got = {(r.column, r.data_type): (r.files, r.file_count, r.all_types, r.category) for r in report.collect()}
    assert got == {
        ("flow_uid", "bigint"): ("Syn-Training.parquet", 1, "bigint; int", "integer_types"),
        ("flow_uid", "int"): ("UDP+x.parquet", 1, "bigint; int", "integer_types"),
        ("protocol", "int"): ("Syn-Training.parquet", 1, "bigint; int; string", "other_types"),
        ("protocol", "bigint"): ("UDP+x.parquet", 1, "bigint; int; string", "other_types"),
        ("protocol", "string"): ("Lab-testing.parquet", 1, "bigint; int; string", "other_types"),
        ("flow_duration", "double"): ("Syn-Training.parquet", 1, "double; float", "floating_point_types"),
        ("flow_duration", "float"): ("UDP+x.parquet", 1, "double; float", "floating_point_types"),
        ("label", "int"): ("UDP+x.parquet", 1, "int; string", "other_types"),
        ("label", "string"): ("Syn-Training.parquet", 1, "int; string", "other_types")}


def test_gate_takes_in_fitting_files_once(spark, folder, tmp_path):
    out, reference = str(tmp_path / "out"), spark.createDataFrame([], STORE).schema

    def run():
        report = guard_store(spark, folder, reference, out, os.path.join(out, "_checkpoint"), files_per_batch=2)
        return {r.file_name: (r.status, r.rows, r.problems) for r in report.collect()}

    first = {"Syn-Training.parquet": ("accepted", 2, []), "UDP+x.parquet": ("accepted", 1, []),
             "Lab-testing.parquet": ("refused", 1, ["flow_duration", "flow_uid", "label", "protocol", "replay"]),
             "Broken-training.parquet": ("unreadable", None, None)}
    assert run() == first
    put(spark, folder, "Late-testing.parquet", [(9, 6, 1.5, "x")], STORE)
    damaged = os.path.join(folder, "Damaged-testing.parquet")  # made up: a good footer, but the rows are gone
    put(spark, folder, "Damaged-testing.parquet", [(i, i, i / 7, str(i)) for i in range(2000)], STORE)
    with open(damaged, "r+b") as file:
        file.write(b"PAR1" + bytes(20_000))
    assert run() == first | {"Late-testing.parquet": ("accepted", 1, []), "Damaged-testing.parquet": ("unreadable", None, None)}
    stored = spark.read.parquet(os.path.join(out, "store"))
    assert sorted(r.flow_uid for r in stored.collect()) == [1, 2, 3, 9]
    aside = spark.read.parquet(os.path.join(out, "set_aside"))
    assert {r.file_name for r in aside.collect()} == {"Lab-testing.parquet", "Broken-training.parquet", "Damaged-testing.parquet"}
