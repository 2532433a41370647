"""Approximate aggregates with bounded memory per task.

* distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``), whose
  registers merge map-side, so the shuffle carries one sketch per group and task;
* quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``),
  which return actual input values within ``1/accuracy`` of the target rank;
* heavy pairs use a weighted Misra-Gries summary of at most ``capacity``
  counters per task (Agarwal et al., "Mergeable summaries", 2012): each
  partition summarises its own rows with pandas inside the task, and the
  summaries merge with a distributed sum and a bounded top-k.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.session import checkpoint_root


def approx_distinct(col: Column, rsd: float = 0.01) -> Column:
    """HyperLogLog++ distinct count with relative standard deviation ``rsd``."""
    return F.approx_count_distinct(col, rsd)


def approx_distinct_with_null(col: str, rsd: float = 0.01) -> Column:
    """Approximate distinct values of ``col``, counting NULL as one value (exactly 0 on no rows)."""
    has_null = F.max(F.col(col).isNull().cast("int"))
    return (F.approx_count_distinct(col, rsd) + F.coalesce(has_null, F.lit(0))).cast("bigint")


def approx_quantiles(col: str, probabilities: Sequence[float], accuracy: int = 10_000) -> Column:
    """Array of approximate quantiles: actual values within ``1/accuracy`` of the target rank."""
    return F.percentile_approx(col, list(probabilities), accuracy)


def _reduce_counters(counts: dict, capacity: int) -> dict:
    """Keeps at most ``capacity`` counters: subtract the (capacity+1)-th largest, drop non-positive."""
    if len(counts) <= capacity:
        return counts
    cut = sorted(counts.values(), reverse=True)[capacity]
    return {k: v - cut for k, v in counts.items() if v - cut > 0}


def _summarise(keys: Sequence[str], weight: str, capacity: int):
    """Per-task summary; emits the counters plus one row (``_total``) with the stream weight."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict = {}
        total = 0
        for pdf in batches:
            if pdf.empty:
                continue
            total += int(pdf[weight].sum())
            grouped = pdf.groupby(list(keys), sort=False, dropna=False)[weight].sum()
            for k, w in grouped.items():
                counters[k] = counters.get(k, 0) + int(w)
            if len(counters) > 2 * capacity:
                counters = _reduce_counters(counters, capacity)
        counters = _reduce_counters(counters, capacity)
        rows = [(*((k,) if len(keys) == 1 else k), v, 0, False) for k, v in counters.items()]
        rows.append((*([None] * len(keys)), 0, total, True))
        yield pd.DataFrame(rows, columns=[*keys, "estimate", "stream_weight", "_total"])

    return run


def heavy_hitters(
    weighted: DataFrame,
    keys: Sequence[str],
    weight: str,
    capacity: int = 64,
) -> DataFrame:
    """Weighted Misra-Gries heavy hitters of ``keys``.

    Returns the surviving keys with ``estimate`` (a lower bound of the true
    total weight) and ``max_error`` (the true total is at most
    ``estimate + max_error``). Every key whose true weight exceeds
    ``W / (capacity + 1)`` (``W`` the total weight) survives.

    Each task keeps at most ``2 * capacity`` counters plus one Arrow batch.
    The per-task summaries are then merged the way Misra-Gries summaries
    compose: counters are summed per key (a distributed aggregate), the
    ``(capacity + 1)``-th largest sum is subtracted from every counter, and
    only positive counters stay. Finding that threshold is a top-k with
    ``capacity + 1`` rows kept per task.
    """
    key_types = ", ".join(f"`{k}` {weighted.schema[k].dataType.simpleString()}" for k in keys)
    schema = f"{key_types}, estimate long, stream_weight long, _total boolean"
    partial = weighted.select(*keys, F.col(weight).cast("long").alias(weight)).mapInPandas(
        _summarise(keys, weight, capacity), schema
    )
    spark = weighted.sparkSession
    checkpoint_root(spark)
    partial = partial.checkpoint()
    total = partial.filter(F.col("_total")).agg(F.sum("stream_weight")).first()[0] or 0
    merged = (
        partial.filter(~F.col("_total")).groupBy(*keys).agg(F.sum("estimate").alias("estimate")).checkpoint()
    )
    cut_rows = merged.orderBy(F.col("estimate").desc()).limit(capacity + 1).agg(
        F.count(F.lit(1)).alias("n"), F.min("estimate").alias("m")
    ).first()
    cut = cut_rows["m"] if cut_rows["n"] > capacity else 0
    return merged.select(
        *keys,
        (F.col("estimate") - F.lit(cut)).alias("estimate"),
        F.lit(total // (capacity + 1)).cast("long").alias("max_error"),
    ).filter(F.col("estimate") > 0)
