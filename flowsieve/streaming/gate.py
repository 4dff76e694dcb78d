"""A gate in front of the flow store: arriving files that fit it are taken in, others are set aside by name.

The stream carries files, not rows. Each micro-batch reads the footers of its
files in Spark tasks, compares their columns with the store's and appends the rows
of those that fit. What a micro-batch writes stands in folders of its own and
replaces what an interrupted try left there, so a file is never taken in twice.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsieve.functions.columns import IDENTITY_COLUMNS, LABEL_COLUMN, is_integer_type, is_numeric_type
from flowsieve.sources.files import file_name, footers

#: Files of one micro-batch; their names, and nothing else of them, pass through the driver.
FILES_PER_BATCH = 1000

#: What a job that can't read its input raises.
SPARK_FAILURES = (PySparkException, Py4JJavaError)

REPORT = "path string, file_name string, status string, rows bigint, problems array<string>"
_LISTING = "path string, modificationTime timestamp, length bigint, content binary"


def store_types(reference: T.StructType) -> dict[str, T.DataType]:
    """Types of the store's columns: wide enough for every numeric type that a file may bring."""
    return {f.name: (T.LongType() if is_integer_type(f.dataType) and f.name in IDENTITY_COLUMNS else
                     T.DoubleType() if is_numeric_type(f.dataType) else f.dataType) for f in reference.fields}


def judge_files(found: DataFrame, reference: T.StructType) -> DataFrame:
    """Whether each file fits the store, and the columns that speak against it.

    Those are columns that only one side has, and ones whose types differ and
    aren't both numeric. Names compare exactly, order doesn't matter, nor does
    the type of the label."""
    numeric = F.lit("^(tinyint|smallint|int|bigint|float|double|decimal.*)$")
    own = F.create_map(*[F.lit(x) for f in reference.fields for x in (f.name, f.dataType.simpleString())])
    unfit = F.filter("columns", lambda c: (c["name"] != LABEL_COLUMN) & F.coalesce(
        (own[c["name"]] != c["type"]) & ~(F.regexp(own[c["name"]], numeric) & F.regexp(c["type"], numeric)), F.lit(False)))
    names = F.transform("columns", lambda c: c["name"])
    expected = F.array(*[F.lit(f.name) for f in reference.fields])
    problems = F.array_sort(F.array_distinct(F.concat(
        F.array_except(expected, names), F.array_except(names, expected), F.transform(unfit, lambda c: c["name"]))))
    return found.withColumn("problems", F.when(F.col("error").isNull(), problems)).select(
        "path", file_name().alias("file_name"),
        F.when(F.col("error").isNotNull(), "unreadable").when(F.size("problems") > 0, "refused").otherwise("accepted").alias("status"),
        "rows", "problems", F.when(F.col("error").isNull(), F.sort_array("columns")).cast("string").alias("types"))


def _unreadable(spark: SparkSession, paths: list[str]) -> list[str]:
    """Files whose footer is in order but whose rows can't be read."""
    def fails(path: str) -> bool:
        try:
            spark.read.parquet(path).write.format("noop").mode("overwrite").save()
            return False
        except SPARK_FAILURES:
            return True

    with ThreadPoolExecutor(8) as pool:
        return [path for path, bad in zip(paths, pool.map(fails, paths)) if bad]


def _take_in(spark: SparkSession, files: list, types: dict[str, T.DataType], out: str) -> None:
    """Write the rows of accepted files to a folder of the store; files with the same types are read together."""
    alike: dict[str, list[str]] = {}
    for row in files:
        alike.setdefault(row["types"], []).append(row["path"])
    rows = spark.createDataFrame([], T.StructType([T.StructField(c, t) for c, t in types.items()]))
    for paths in alike.values():
        rows = rows.unionByName(spark.read.parquet(*paths).select(*[F.col(f"`{c}`").cast(t).alias(c) for c, t in types.items()]))
    rows.write.mode("overwrite").parquet(out)


def guard_store(spark: SparkSession, folder: str, reference: T.StructType, out: str, checkpoint: str,
                files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Run the gate over the files of ``folder`` that are new, and return the report on all files so far.

    Rows of accepted files go to ``out``/store; the names of refused and unreadable
    files, with the reason, to ``out``/set_aside. The files themselves stay where they are."""
    types = store_types(reference)

    def write(batch: DataFrame, batch_id: int) -> None:
        place = f"batch={batch_id}"
        judged = judge_files(footers(batch), reference).collect()
        accepted = [r for r in judged if r["status"] == "accepted"]
        try:
            _take_in(spark, accepted, types, os.path.join(out, "store", place))
        except SPARK_FAILURES:
            bad = set(_unreadable(spark, [r["path"] for r in accepted]))
            if not bad:
                raise
            accepted = [r for r in accepted if r["path"] not in bad]
            judged = [dict(r.asDict(), status="unreadable", rows=None, problems=None) if r["path"] in bad else r for r in judged]
            _take_in(spark, accepted, types, os.path.join(out, "store", place))
        report = spark.createDataFrame([tuple(r[c] for c in ("path", "file_name", "status", "rows", "problems")) for r in judged], REPORT)
        report.where("status != 'accepted'").write.mode("overwrite").parquet(os.path.join(out, "set_aside", place))
        report.write.mode("overwrite").parquet(os.path.join(out, "report", place))

    files = (spark.readStream.format("binaryFile").schema(_LISTING).option("pathGlobFilter", "*.parquet")
             .option("recursiveFileLookup", True).option("maxFilesPerTrigger", files_per_batch).load(folder))
    (files.select("path", "modificationTime", "length").writeStream.foreachBatch(write)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(REPORT).parquet(os.path.join(out, "report", "*")).select("file_name", "status", "rows", "problems")
