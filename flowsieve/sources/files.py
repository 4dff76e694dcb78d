"""Folders of Parquet files as data: what each file is, and whether it can be read.

Only the footers are read, in Spark tasks, so neither the number nor the size of
the files matters much, and a file that can't be read is a row with an error.
Footers are opened with ``pyarrow``, which reaches local folders, HDFS, S3 and
Google Cloud Storage.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Footers that one task reads.
FILES_PER_TASK = 64

FOOTER_SCHEMA = ("path string, size_bytes bigint, modified_at timestamp, rows bigint, "
                 "columns array<struct<name: string, type: string>>, error string")


def _spark_type(arrow_type) -> str:
    from pyspark.errors import PySparkException
    from pyspark.sql.pandas.types import from_arrow_type

    try:
        return from_arrow_type(arrow_type.value_type if str(arrow_type).startswith("dictionary") else arrow_type).simpleString()
    except PySparkException:  # a type that Spark doesn't have
        return str(arrow_type)


def _footer(path: str) -> tuple:
    """Rows, columns and error of one file."""
    import pyarrow.fs
    import pyarrow.parquet

    try:
        if path.startswith("file:"):
            store, name = pyarrow.fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
        else:
            store, name = pyarrow.fs.FileSystem.from_uri(quote(path, safe=":/@"))
        with store.open_input_file(name) as file:
            footer = pyarrow.parquet.ParquetFile(file)
            return footer.metadata.num_rows, [(f.name, _spark_type(f.type)) for f in footer.schema_arrow], None
    except Exception as error:  # whatever is wrong with a file is its status
        return None, None, f"{type(error).__name__}: {error}"


def _footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for files in batches:
        found = [_footer(path) for path in files["path"]]
        for place, name in enumerate(("rows", "columns", "error")):
            files[name] = pd.Series([f[place] for f in found], index=files.index, dtype="Int64" if name == "rows" else "object")
        yield files


def footers(files: DataFrame) -> DataFrame:
    """Rows, columns and error of each file of a listing (path, length, modificationTime)."""
    listed = files.select("path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))
    tasks = max(1, -(-listed.count() // FILES_PER_TASK))
    return listed.repartition(tasks, "path").mapInPandas(_footers, FOOTER_SCHEMA)


def read_footers(spark: SparkSession, folder: str, pattern: str = "*.parquet") -> DataFrame:
    """Footers of all files in a folder and its subfolders."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", pattern).load(folder))
    return footers(files)


def file_name(path="path") -> Column:
    """The last part of a path."""
    return F.substring_index(path, "/", -1)
