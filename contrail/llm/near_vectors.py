"""Approximate nearest neighbours by inner product with a hash-prefix forest.

After Bawa, Condie and Ganesan, "LSH Forest" (2005). Every tree gives each
vector a long string of hash bits, one random hyperplane per bit, and keeps
the strings sorted. A query descends each tree to its longest matching prefix.
Then all trees ascend together, one bit at a time, until the vectors below
the current prefixes are enough candidates. Candidates are ranked by their
exact inner products.

How many are enough depends on the vectors: a few in clear clusters, most of
them if all directions are equally full. So every forest first answers some of
its queries exhaustively, and takes more candidates until it finds ``RECALL``
of their nearest vectors.

Equal vectors are stored once with their smallest ids, so a vector that a third
of all rows share costs no more than any other. The vectors are dealt at
random into shards of bounded size, each with a forest of its own, and the
queries go to the shards in blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.sources.writers import stored

TREES = 12
BITS = 32
CANDIDATES = 0.01  # share of a shard that every tree gives on average, at first
RECALL = 0.96  # of the nearest vectors in a shard, measured on its trial queries
TRIALS = 100
SHARD_ROWS = 16_384
QUERY_ROWS = 16_384


class PrefixForest:
    """Sorted hash strings of a set of vectors, one array per tree."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 0) -> None:
        # A shift of all vectors changes all inner products with a query alike, so it keeps their
        # order; around their centre the vectors differ most in direction. One more coordinate gives
        # all the same length, so that the largest inner product is also the smallest angle.
        vectors = vectors - vectors.mean(0)
        lengths = np.einsum("ij,ij->i", vectors, vectors)
        level = np.sqrt(np.maximum(lengths.max() - lengths, 0))
        random = np.random.default_rng(seed)
        self._planes = random.standard_normal((vectors.shape[1] + 1, trees * BITS))
        self._keys = self._hash(np.column_stack([vectors, level]))
        self._order = np.argsort(self._keys, axis=1, kind="stable")
        self._sorted = np.take_along_axis(self._keys, self._order, axis=1)

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        """Tree by vector: hash strings, first bit highest."""
        bits = (vectors @ self._planes > 0).reshape(len(vectors), -1, BITS)
        return (bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))).T.copy()

    def candidates(self, queries: np.ndarray, wanted: int) -> list[np.ndarray]:
        """Vector numbers for each query: those below the deepest common level with enough of them."""
        keys = self._hash(np.column_stack([queries, np.zeros(len(queries))]))
        low, high = np.zeros(keys.shape, np.int64), np.full(keys.shape, self._sorted.shape[1])
        open_queries = np.ones(len(queries), bool)
        for level in range(BITS, 0, -1):
            free = (1 << (BITS - level)) - 1
            for tree, row in enumerate(self._sorted):
                own = keys[tree, open_queries]
                low[tree, open_queries] = np.searchsorted(row, own & ~free)
                high[tree, open_queries] = np.searchsorted(row, own | free, side="right")
            open_queries &= (high - low).sum(0) < wanted
            if not open_queries.any():
                break
        low[:, open_queries], high[:, open_queries] = 0, self._sorted.shape[1]
        return [
            np.unique(np.concatenate([self._order[t, low[t, q] : high[t, q]] for t in range(len(keys))]))
            for q in range(len(queries))
        ]


def best_rows(known: np.ndarray, ids: np.ndarray, query: np.ndarray, near: np.ndarray, k: int) -> list[tuple[float, int]]:
    """The ``k`` rows of largest inner product among the vectors numbered ``near``: negative product and id."""
    scores = known[near] @ query
    best = np.lexsort((near, -scores))[:k]
    return sorted((-scores[i], int(own)) for i in best for own in ids[near[i]])[:k]


def enough_candidates(forest: PrefixForest, known: np.ndarray, ids: np.ndarray, queries: np.ndarray, k: int) -> int:
    """How many candidates, repeats between trees included, find ``RECALL`` of the ``k`` nearest other rows.

    Measured on at most ``TRIALS`` queries spread over all, whose nearest rows are found exhaustively.
    """
    trials = queries[np.unique(np.linspace(0, len(queries) - 1, TRIALS).astype(int))]
    # The nearest of all is mostly the query's own row, which every forest finds.
    true = [{own for _, own in best_rows(known, ids, query, np.arange(len(known)), k + 1)[1:]} for query in trials]
    wanted = TREES * max(int(len(known) * CANDIDATES), k + 1)
    while wanted < TREES * len(known):
        near = forest.candidates(trials, wanted)
        found = [{own for _, own in best_rows(known, ids, query, own, k + 1)} for query, own in zip(trials, near, strict=True)]
        if sum(len(a & b) for a, b in zip(true, found, strict=True)) >= RECALL * sum(map(len, true)):
            break
        wanted = int(wanted * 1.5)
    return wanted


def _usable(vector: Column) -> Column:
    """Not NULL, not all zero, and every component a finite number."""
    infinite = float("inf")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest other rows found for each query row.

    ``score`` is the inner product in double precision; ties go to the smaller
    id. Vectors that are NULL, zero, or hold a component that is NULL or not
    finite take no part; all others must have the same length. With fewer
    than ``k`` other rows, all are returned.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), is_query.alias("query"))
    rows = stored(rows.filter(_usable(F.col("vector")) & F.col("id").isNotNull()), "vectors")
    # Only the k + 1 smallest ids of equal vectors can be among a query's k nearest.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    first = rows.select("id", "vector").withColumn("place", place).filter(F.col("place") <= k + 1)
    distinct = first.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    asked = rows.filter("query").select("vector").distinct()
    count, queries = rows.select("vector").distinct().count(), asked.count()
    shards, blocks = -(-count // SHARD_ROWS) or 1, -(-queries // QUERY_ROWS) or 1
    dealt = F.xxhash64("vector")
    data = distinct.withColumn("shard", F.pmod(dealt, F.lit(shards))).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )
    asks = asked.withColumn("block", F.pmod(dealt, F.lit(blocks))).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    )

    def search(data: pd.DataFrame, asks: pd.DataFrame) -> pd.DataFrame:
        if data.empty or asks.empty:
            return pd.DataFrame({"vector": [], "found": []}, dtype=object)
        data = data.sort_values("ids", key=lambda ids: ids.str[0])
        known, wanted = (np.stack(side["vector"]).astype(float) for side in (data, asks))
        ids = data["ids"].to_numpy()
        forest = PrefixForest(known)
        near = forest.candidates(wanted, enough_candidates(forest, known, ids, wanted, k))
        hits = [best_rows(known, ids, query, own, k + 1) for query, own in zip(wanted, near, strict=True)]
        found = [[{"score": -far, "id": own} for far, own in rows] for rows in hits]
        return pd.DataFrame({"vector": asks["vector"].to_numpy(), "found": found})

    kind = rows.schema["vector"].dataType.simpleString()
    found = data.groupBy("shard", "block").cogroup(asks.groupBy("shard", "block")).applyInPandas(
        search, f"vector {kind}, found array<struct<score: double, id: long>>"
    )
    # At most k + 1 rows from every shard.
    merged = found.groupBy("vector").agg(F.flatten(F.collect_list("found")).alias("found"))
    ordered = F.array_sort(F.transform("found", lambda f: F.struct((-f["score"]).alias("far"), f["id"].alias("id"))))
    merged = stored(merged.select("vector", F.slice(ordered, 1, k + 1).alias("found")), "nearest")
    others = F.slice(F.filter("found", lambda f: f["id"] != F.col("query_id")), 1, k)
    hits = rows.filter("query").select(F.col("id").alias("query_id"), "vector").join(merged, "vector")
    hits = hits.select("query_id", F.posexplode(others).alias("place", "hit"))
    return hits.select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("hit.id").alias("vec_id"), (-F.col("hit.far")).alias("score")
    )
