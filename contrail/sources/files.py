"""Readers for raw delivered files: text logs and CSV tables.

These are the entry points for data as it lands, before it is stored as
Parquet. Lines read from text carry the same columns as the stored line
tables (``line_id``, ``source_file``, ``line``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.records import typed_records
from contrail.sources.writers import stored


def scan_text_lines(spark: SparkSession, path: str, with_order: bool = False) -> DataFrame:
    """Reads text files, one row per line (column ``line``), plus ``source_file``.

    ``line_id`` is unique for the read. With ``with_order``, ``line_order``
    orders lines by file name and then by position inside the file.
    """
    df = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("_block"),
    )
    if with_order:
        df = df.withColumn("line_order", F.struct("source_file", "_block", "line_id"))
    return df.drop("_block")


def scan_delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of the files in a folder and its subfolders, numbered in order.

    ``line_id`` counts from 1, by file name and then by place in the file, and is the same
    on every read of the same files. ``source_file`` is the path from the folder on, its
    own name included. ``header`` is the first line of the file.

    A first pass counts the lines of every split of a file; the reader then numbers lines by
    split, so no file goes through one task.
    """
    name = folder.rstrip("/").rsplit("/", 1)[-1]
    lines = spark.read.option("recursiveFileLookup", True).text(folder)
    lines = lines.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"),
    )
    counted = lines.groupBy("path", "split").agg(
        F.min("at").alias("first"), F.count("*").alias("n"), F.min_by("line", "at").alias("header")
    )
    # One row per split of a file.
    earlier = F.sum("n").over(Window.orderBy("path", "split").rowsBetween(Window.unboundedPreceding, -1))
    header = F.first("header").over(Window.partitionBy("path").orderBy("split"))
    splits = stored(counted, "file_splits").select(
        "path", "split", (F.coalesce(earlier, F.lit(0)) - F.col("first") + 1).alias("shift"), header.alias("header")
    )
    return lines.join(splits, ["path", "split"]).select(
        (F.col("at") + F.col("shift")).alias("line_id"),
        F.concat(F.lit(f"{name}/"), F.substring_index("path", f"/{name}/", -1)).alias("source_file"),
        "line",
        "header",
    )


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads CSV files with a header; a quote inside a quoted field is doubled.

    With ``schema`` the columns are matched by the names in each file's header, and the column
    ``rejected`` says why a line can't be read (see :func:`typed_records`); it is NULL
    for all others. Without it the types are inferred, which costs an extra
    pass, matches columns by place and turns a column with one bad value into strings.
    """
    if schema is None:
        return spark.read.csv(path, header=True, inferSchema=True, escape='"')
    records = typed_records(scan_delivered_lines(spark, path), schema)
    return records.select(*schema.names, F.col("reason").alias("rejected"))
