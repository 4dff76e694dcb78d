"""Session settings that the corpus operators need."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from flowsieve.session import checkpoint_root

#: Texts go to Python workers in batches of at most so many rows, as a batch is held in memory whole.
BATCH_ROWS = 1000


def prepare(frame: DataFrame) -> None:
    """Name the checkpoint folder and bound the batches of the frame's session."""
    spark = frame.sparkSession
    checkpoint_root(spark)
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > BATCH_ROWS:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query run inside as it ends, for queries that store their result."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, True)
    try:
        yield
    finally:
        spark.conf.set(name, before)
