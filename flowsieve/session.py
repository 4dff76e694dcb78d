"""Session helpers: a sensible default SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC timestamps (windows are aligned to UTC),
# adaptive execution for runtime re-planning and skew splitting, and a
# RocksDB state store so streaming de-duplication state can outgrow memory.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = "local[*]", app_name: str = "flowsieve",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above.

    On a cluster pass ``master=None`` to keep the launcher's master. Leave
    ``shuffle_partitions`` unset to keep the launcher's value, or size it to
    the data (about 128-256 MB per partition); adaptive execution coalesces
    partitions that turn out small.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


#: Java doesn't compile methods with more bytecode than this.
COMPILED_BYTES = 8000


def prepare_wide_rows(spark: SparkSession) -> None:
    """Let Spark split up the code for rows of many columns where one method for all of them would be too large to compile.

    Such a method is interpreted for every row, which takes several times as long."""
    name = "spark.sql.codegen.hugeMethodLimit"
    if int(spark.conf.get(name)) > COMPILED_BYTES:
        spark.conf.set(name, COMPILED_BYTES)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    It is the one the cluster names in ``spark.checkpoint.dir``. Only a local
    session without that setting gets a fresh folder under the system's
    temporary one; executors of a cluster could not share such a folder, so
    there the setting is required.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(configured)
        return configured
    if context.getCheckpointDir() is None:
        if not context.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="flowsieve-ckpt-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path for a named intermediate table inside the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), name)


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a table that the caller made itself in this run and no longer needs."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def root_path(spark: SparkSession, root: str, name: str) -> str:
    """A folder for jobs that go on with new files under ``root``, such as streams, and for reports."""
    tag = hashlib.sha1(os.path.abspath(root).encode("utf-8")).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), f"artifacts-{tag}", name)


def artifact_path(spark: SparkSession, root: str, name: str) -> str:
    """Where jobs keep a named artefact (medians, the cleaned table, folds, models) of the flow deliveries under ``root``.

    The folder's name follows from the names, sizes and times of the delivered
    files, so a new delivery gets new artefacts."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load([os.path.join(root, f"{table}.parquet") for table in ("flows", "flows_late")])
             .select(F.xxhash64("path", "modificationTime", "length").cast("decimal(20,0)").alias("h")))
    count, total = files.agg(F.count("*"), F.sum("h")).first()
    return root_path(spark, root, f"delivery-{count}-{hashlib.sha1(str(total).encode()).hexdigest()[:12]}/{name}")


def table_ready(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a table that was written to its end."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
