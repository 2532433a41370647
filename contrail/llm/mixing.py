"""Mixing sources to target weights by weighted fair queueing.

Each source has a weight and the sources share a total budget. A source never
gives more than ``max_repeats`` times its own size; what it cannot give is
shared out again by weight. Within a source the documents are shuffled by a
hash of their id and queued, again and again up to ``max_repeats`` times. A
queued copy finishes at the virtual time *tokens of its source up to and
including it, divided by the source's target*, so at any virtual time all
sources have been served in proportion to their targets. The copies are
range-sorted by finish time over all sources and taken until the budget is
used up. The targets add up to the budget, so it ends at the virtual time one,
in the middle of some documents: those are taken up to the word that is due.

No step gathers a source in one task: cumulative sizes are summed in
:data:`SLICES` hash slices per source and shifted by the slices before, and
the mix is summed per range partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.sources.writers import stored
from contrail.operators.ranking import global_row_number

SLICES = 4096  # hash slices per source
WEIGHTS = (1, 2, 3)


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Adds ``weight``: the given weights in turn over the sources by code point, NULL last."""
    ranked = global_row_number(sources, [F.col("source").asc_nulls_last()], "position")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return ranked.withColumn("weight", F.get(cycle, (F.col("position") - 1) % len(weights))).drop("position")


def source_targets(sources: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Adds ``target``: each source's share of the sum of all ``source_size``.

    Shares follow ``weight`` (above zero), but none exceeds ``max_repeats``
    times the source's size. They are ``weight * level`` below that limit.
    Newton steps find the level at which they use up the total; each step is
    one aggregate, and the level only rises until no further source is full.
    """
    limit = F.col("source_size") * float(max_repeats)
    total, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level, before = (total or 0) / (weight or 1), None
    while level != before:
        full = limit <= F.col("weight") * level
        given, open_weight = sources.agg(
            F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        before = level
        if open_weight:
            level = max(level, (total - given) / open_weight)
    return sources.withColumn("target", F.least(limit, F.col("weight") * level))


def queue_positions(docs: DataFrame) -> DataFrame:
    """Adds ``done``: the words of the document's source up to and including it, in shuffled order.

    ``docs`` has ``doc_id, source, size``. Equal rows may swap places.
    """
    turn = F.xxhash64("doc_id")
    dealt = docs.withColumn("turn", turn).withColumn("slice", F.pmod("turn", F.lit(SLICES)))
    slices = dealt.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        F.col("source").alias("s"), F.col("slice").alias("n"), F.coalesce(F.sum("slice_size").over(before), F.lit(0)).alias("start")
    )
    inside = Window.partitionBy("source", "slice").orderBy("turn", "doc_id", "size")
    summed = dealt.withColumn("inside", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    joined = summed.join(slices, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("n")))
    return joined.withColumn("done", F.col("start") + F.col("inside")).drop("s", "n", "start", "inside", "slice")


def take_from_queues(queued: DataFrame, max_repeats: int = 3) -> DataFrame:
    """``row, taken, mix_start`` of each document in the mix.

    ``queued`` has ``row, doc_id, size, source_size, target, turn, done``, and ``row`` is unique.
    ``taken`` counts the words of all copies, and ``mix_start`` the words of the
    mix before the first one.
    """
    copies = F.explode(F.array(*[F.lit(copy) for copy in range(max_repeats)]))
    queue = queued.filter("size > 0 and target > 0").withColumn("copy", copies)
    done = F.col("copy") * F.col("source_size") + F.col("done")
    due = F.floor("target") - done + F.col("size")
    queue = queue.select(
        "row",
        F.least("size", due).alias("words"),
        # A total order: finish time, then the shuffled order.
        F.struct((done / F.col("target")).alias("finish"), "turn", "doc_id", "row").alias("place"),
    ).filter("words > 0")
    dealt = stored(queue.repartitionByRange("place").withColumn("part", F.spark_partition_id()), "fair_queue")
    # One row per range partition.
    parts = dealt.groupBy("part").agg(F.sum("words").alias("part_words"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_words").over(before), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumn("until", F.sum("words").over(inside)).join(parts, "part")
    start = F.col("part_start") + F.col("until") - F.col("words")
    return placed.groupBy("row").agg(F.sum("words").alias("taken"), F.min(start).alias("mix_start"))


def fair_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = 3) -> DataFrame:
    """Mixes ``docs`` (``doc_id, source, size``) into as many words as they hold.

    Returns every row with ``source_size``, ``target`` (its source's words in
    the mix), ``taken`` (its own words in the mix, up to ``max_repeats`` times its
    size) and ``mix_start`` (the words of the mix before it; NULL if it isn't taken). The words
    taken from a source are its target, rounded down. Documents without words
    and sources without words are never taken; a NULL source is a source of
    its own. The result depends only on the rows, not on their order or
    partitions; of equal rows any may be the one that is taken. An empty
    table gives an empty result.
    """
    docs = stored(docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size")), "sizes")
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(source_targets(stored(cyclic_weights(sources, weights), "sources"), max_repeats), "targets")
    targets = sources.select(F.col("source").alias("s"), "source_size", "target")
    queued = queue_positions(docs).join(targets, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    queued = stored(queued.withColumn("row", F.monotonically_increasing_id()), "queues")
    mixed = queued.join(take_from_queues(queued, max_repeats), "row", "left")
    return mixed.withColumn("taken", F.coalesce("taken", F.lit(0))).drop("row", "turn", "done")
