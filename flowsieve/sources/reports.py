"""Writing report tables.

Reports are written as Parquet (exact types, cheap to read back) and, on
request, as CSV with a header. The schema is always explicit, so an empty
report still carries its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with ``df``; CSV gets a header row."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        writer.parquet(path)


def read_csv_report(spark, path: str, schema) -> DataFrame:
    """Read a CSV report back with its declared schema (no inference)."""
    return spark.read.schema(schema).option("header", True).csv(path)
