"""Reports on folders of export files, from their footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions import expressions as X
from flowsieve.sources.files import file_name

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
FLOAT_TYPES = ("float", "double")


def file_inventory(footers: DataFrame) -> DataFrame:
    """One row per file: family and split by its name, size, age, rows, columns and whether it can be read."""
    name = file_name()
    return footers.withColumn("file_name", name).select(
        "file_name", F.coalesce(X.file_family("file_name"), X.file_stem("file_name")).alias("family"),
        F.coalesce(X.file_split("file_name"), F.lit("unknown")).alias("split"),
        "size_bytes", F.round(F.col("size_bytes") / 1048576, 6).alias("size_mb"), "modified_at", "rows",
        F.when(F.col("columns").isNotNull(), F.size("columns")).alias("columns"),
        F.when(F.col("error").isNull(), "ok").otherwise("error").alias("read_status"), "error")


def _all_of(types: str, allowed: tuple[str, ...]) -> Column:
    return F.forall(types, lambda t: t.isin(*allowed))


def schema_type_differences(footers: DataFrame, name: Column) -> DataFrame:
    """Columns that don't have one type in all files: a row per column and type, with the files that use it.

    ``name`` tells what a file is called in the report. Files are counted per
    column and type before types are compared, so their number doesn't matter;
    only the lists of names of differing columns are gathered."""
    cells = (footers.where("error IS NULL").select(name.alias("file"), F.explode("columns").alias("c"))
             .select("file", F.col("c.name").alias("column"), F.col("c.type").alias("data_type")))
    types = (cells.groupBy("column").agg(F.array_sort(F.collect_set("data_type")).alias("types")).where(F.size("types") > 1))
    category = (F.when(_all_of("types", INTEGER_TYPES), "integer_types").when(_all_of("types", FLOAT_TYPES), "floating_point_types")
                .otherwise("other_types"))
    return (cells.join(types, "column").groupBy("column", "data_type", "types").agg(
        F.array_join(F.array_sort(F.collect_list("file")), "; ").alias("files"), F.count("*").alias("file_count"))
        .select("column", "data_type", "files", "file_count", F.array_join("types", "; ").alias("all_types"), category.alias("category")))
