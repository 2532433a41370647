"""Sinks: Parquet tables written by partition, and intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import work_path

# Files that a task may write at the same time.
OPEN_FILES = 24


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a result as Parquet under the checkpoint folder and reads it back.

    This cuts the lineage: an executor that is lost later costs no
    recomputation of ``df``, and Spark plans the next joins with the table's
    real size.
    """
    path = work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_sorted(df: DataFrame, path: str, order: list[str]) -> DataFrame:
    """Writes a new Parquet table whose files, read by name, hold all rows in order.

    The rows are range-partitioned, so no task sorts everything. Returns one row per file:
    ``file``, ``rows``, and its ``first`` and ``last`` key as structs of the ``order`` columns,
    by which a reader finds the file that holds a key.
    """
    df.orderBy(*order).write.parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    key = F.struct(*order)
    return written.groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.count("*").alias("rows"), F.min(key).alias("first"), F.max(key).alias("last")
    )


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Writes a Parquet table partitioned by ``partition_cols``.

    Overwrite is dynamic: only the partitions present in ``df`` are replaced,
    so a rerun replaces what it wrote and leaves other partitions alone.

    Rows are rebalanced by partition value first. Adaptive execution splits a
    value that is too large for one task and merges small ones, so the number
    of files follows the size of each partition and not the number of tasks.
    """
    (
        df.hint("rebalance", *[F.col(c) for c in partition_cols])
        .sortWithinPartitions(*partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def rewrite_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Like :func:`write_partitioned`, for rows that already lie together by partition value.

    Nothing is shuffled or sorted: a task writes its rows as they come, to one open file per partition value.
    Only tasks that meet more than ``OPEN_FILES`` values sort the rest of their rows.
    """
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, OPEN_FILES)
    try:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")
            .partitionBy(*partition_cols)
            .parquet(path)
        )
    finally:
        conf.set(name, before)
