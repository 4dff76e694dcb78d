"""Positions and running sums over a whole table in a given order."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.session import scratch_path


def running_sums(table: DataFrame, order: list[Column], columns: list[str]) -> DataFrame:
    """Add ``position`` (from 1), and for each column ``<c>_so_far``, its sum
    up to and including the row, and ``<c>_total``.

    ``order`` must leave no ties. Rows are cut into ranges of that order,
    stored once, and numbered within each range; the counts and sums of the
    ranges before come from a table with one row per range. No task holds the
    whole table."""
    spark = table.sparkSession
    path = scratch_path(spark, f"ranges-{uuid.uuid4().hex}")
    table.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("_one", F.lit(1))
    sums = ["_one", *columns]
    ranges = rows.groupBy("_range").agg(*[F.sum(c).alias(c) for c in sums])
    before, whole = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    ranges = ranges.select("_range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in sums],
                           *[F.sum(c).over(whole).alias(f"{c}_total") for c in columns])
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    so_far = {c: F.col(f"{c}_before") + F.sum(c).over(within) for c in sums}
    return rows.join(ranges, "_range").select(
        *table.columns, so_far["_one"].alias("position"), *[so_far[c].alias(f"{c}_so_far") for c in columns], *[f"{c}_total" for c in columns])
