"""Sorting, top-k and ranking without pulling data into one task.

* :func:`top_k` keeps the first ``k`` rows of an ordering. Spark plans
  ``orderBy().limit(k)`` as ``TakeOrderedAndProject``: each task keeps only
  its best ``k`` rows, so the final merge sees ``k`` rows per task.
* :func:`global_row_number` numbers *all* rows of an ordering. A window with
  no partition would move every row into one task; instead the rows are
  range-partitioned by the sort, each partition numbers its own rows, and a
  per-partition offset (one row per partition, broadcast) is added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import checkpoint_root

_PARTITION_SHIFT = 33  # monotonically_increasing_id puts the partition index above bit 33


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows by ``order`` (a total order), optionally numbered 1..k."""
    head = df.orderBy(*order).limit(k)
    if rank_col is None:
        return head
    # At most k rows reach this window.
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def global_row_number(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Numbers every row 1..N by ``order`` (a total order), distributed.

    The sorted rows with their in-partition positions are checkpointed once,
    so the per-partition counts and the numbered rows are read from the same
    files and always agree, also when a task is recomputed.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_mono", F.monotonically_increasing_id())
    ordered = ordered.withColumn("_part", F.shiftright("_mono", _PARTITION_SHIFT)).checkpoint()
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a bounded table, safe to number in one task and broadcast.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    local = F.col("_mono") - F.shiftleft(F.col("_part"), _PARTITION_SHIFT)
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, (F.col("_offset") + local + 1).cast("int"))
        .drop("_mono", "_part", "_offset")
    )


def pair_order(by: str = "pair") -> list[Column]:
    if by == "pair":
        return [F.col("airline_a").asc(), F.col("airline_b").asc()]
    if by == "count":
        return [F.col("pair_count").desc(), F.col("airline_a").asc(), F.col("airline_b").asc()]
    raise ValueError(f"unknown pair order {by!r}")


def first_n_pairs(pairs: DataFrame, n: int = 10, by: str = "pair") -> DataFrame:
    """The first ``n`` pairs of an order, with ``list_position`` 1..n."""
    return top_k(pairs, pair_order(by), n, rank_col="list_position")


def rank_pairs(pairs: DataFrame) -> DataFrame:
    """All pairs with ``pair_rank``: count descending, then names ascending."""
    return global_row_number(pairs, pair_order("count"), rank_col="pair_rank")


def sorted_pairs(pairs: DataFrame) -> DataFrame:
    """All pairs with ``list_position``: their place in ascending order of the names."""
    numbered = global_row_number(pairs, pair_order("pair"), rank_col="list_position")
    return numbered.select(F.col("list_position").cast("bigint"), "airline_a", "airline_b", "pair_count")
