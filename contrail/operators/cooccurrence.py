"""Co-occurrence of items that share a group, weighted by the smaller count.

The flight question: for each pair of airlines, over all (date, airport)
groups they share, sum ``min(flights of a, flights of b)``. The operators take
the group keys and the item column as arguments, so they work on any table.

Plan shape, chosen for skewed data:

1. :func:`count_group_items` counts rows per (group, item). This is a plain
   ``groupBy().count()``, so Spark combines map-side before the shuffle: a hot
   group (an airport holding a third of all rows) ships one row per airline
   and map task, not one row per flight.
2. :func:`weighted_group_pairs` gathers each group's *distinct* items with
   their counts (bounded by the number of distinct items, never by rows) and
   emits each unordered pair once, with JVM-side higher-order functions.
3. :func:`sum_pair_weights` totals the weights per pair, again with a
   map-side partial aggregate.

Where a group can hold very many distinct items, such as aircraft instead of
airlines, :func:`weighted_group_pairs_in_blocks` spreads the pairs of one
group over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_group_items(
    df: DataFrame,
    keys: Sequence[str],
    item: str,
    order_col: str | None = None,
    count_col: str = "n",
) -> DataFrame:
    """Counts rows per (group keys, item); NULL items are dropped, NULL keys form groups.

    With ``order_col``, also keeps ``first_order``, the smallest ``order_col``
    of the item in the group (its first appearance).
    """
    aggs = [F.count(F.lit(1)).alias(count_col)]
    if order_col is not None:
        aggs.append(F.min(order_col).alias("first_order"))
    return df.filter(F.col(item).isNotNull()).groupBy(*keys, item).agg(*aggs)


def filter_shared_groups(
    counts: DataFrame, keys: Sequence[str], item: str, count_col: str = "n"
) -> DataFrame:
    """Groups with more than one distinct item, with ``n_items`` and ``n_rows``.

    Takes the output of :func:`count_group_items`, where each row is one
    distinct item of a group.
    """
    return (
        counts.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_items"), F.sum(count_col).alias("n_rows"))
        .filter(F.col("n_items") > 1)
    )


def collect_group_items(
    counts: DataFrame, keys: Sequence[str], item: str, count_col: str = "n"
) -> DataFrame:
    """Each group's items, one entry per row (repeats kept), sorted, plus ``n_rows``.

    Built from per-item counts so that only distinct items travel through the
    shuffle; the repeats are expanded at the end with ``array_repeat``.
    """
    members = F.sort_array(F.collect_list(F.struct(F.col(item).alias("v"), F.col(count_col).alias("c"))))
    expanded = F.flatten(F.transform(members, lambda m: F.array_repeat(m["v"], m["c"].cast("int"))))
    return counts.groupBy(*keys).agg(
        expanded.alias("items"), F.sum(count_col).cast("bigint").alias("n_rows")
    )


def _pairs_of(members: Column, a: str, b: str) -> Column:
    """All (i < j) pairs of a sorted member array, as structs (a, b, weight)."""
    size = F.size(members)
    return F.flatten(
        F.transform(
            members,
            lambda x, i: F.transform(
                F.slice(members, i + 2, F.greatest(size - i - 1, F.lit(0))),
                lambda y: F.struct(
                    x["v"].alias(a), y["v"].alias(b), F.least(x["c"], y["c"]).alias("weight")
                ),
            ),
        )
    )


def weighted_group_pairs(
    counts: DataFrame,
    keys: Sequence[str],
    item: str,
    ordered_by_first: bool = False,
    count_col: str = "n",
    a: str = "airline_a",
    b: str = "airline_b",
) -> DataFrame:
    """One row per group and unordered pair of distinct items, weighted by the smaller count.

    ``counts`` is the output of :func:`count_group_items`. By default a pair is
    oriented so that ``a < b`` in code-point order. With ``ordered_by_first``
    (counts built with ``order_col``), ``a`` is the item that appeared first
    in the group. A group with k items gives k(k-1)/2 rows.
    """
    sort_key = F.col("first_order") if ordered_by_first else F.col(item)
    member = F.struct(
        sort_key.alias("s"), F.col(item).alias("v"), F.col(count_col).alias("c")
    )
    grouped = (
        counts.groupBy(*keys)
        .agg(F.sort_array(F.collect_list(member)).alias("_members"))
        .filter(F.size("_members") > 1)
    )
    pairs = grouped.select(*keys, F.explode(_pairs_of(F.col("_members"), a, b)).alias("_p"))
    return pairs.select(*keys, "_p.*")


def weighted_group_pairs_in_blocks(
    counts: DataFrame,
    keys: Sequence[str],
    item: str,
    count_col: str = "n",
    a: str = "airline_a",
    b: str = "airline_b",
    block_items: int = 256,
) -> DataFrame:
    """The rows of :func:`weighted_group_pairs` for groups with any number of distinct items.

    The items of a group are dealt by hash into blocks of about ``block_items``,
    and every two blocks meet in a row of their own. No row holds more than two
    blocks or their pairs, and the blocks of a large group are spread over all
    tasks. An item is sent once per block of its group: once in a small group.
    """
    size = F.count(F.lit(1))
    sizes = counts.groupBy(*keys).agg(F.ceil(size / block_items).cast("int").alias("_blocks"), size.alias("_items"))
    c, s = counts.alias("c"), sizes.filter(F.col("_items") > 1).alias("s")
    same_group = [F.col(f"c.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    own = F.pmod(F.xxhash64(f"c.{item}"), F.col("_blocks")).cast("int")
    dealt = c.join(s, same_group).select("c.*", own.alias("_own"), F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other"))
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
    # The fields of a member are those that _pairs_of reads.
    member = F.struct(F.col(item).alias("v"), F.col(count_col).alias("c"))
    met = dealt.groupBy(*keys, low.alias("_low"), high.alias("_high")).agg(
        F.sort_array(F.collect_list(F.when(F.col("_own") == low, member))).alias("_left"),
        F.collect_list(F.when(F.col("_own") != low, member)).alias("_right"),
    )
    across = F.flatten(
        F.transform(
            "_left",
            lambda x: F.transform(
                "_right",
                lambda y: F.struct(
                    F.least(x["v"], y["v"]).alias(a),
                    F.greatest(x["v"], y["v"]).alias(b),
                    F.least(x["c"], y["c"]).alias("weight"),
                ),
            ),
        )
    )
    within = _pairs_of(F.col("_left"), a, b)
    pairs = F.when(F.col("_low") == F.col("_high"), within).otherwise(across)
    return met.select(*keys, F.explode(pairs).alias("_p")).select(*keys, "_p.*")


def sum_pair_weights(
    pairs: DataFrame,
    by: Sequence[str] = (),
    a: str = "airline_a",
    b: str = "airline_b",
    weight: str = "weight",
    out: str = "pair_count",
) -> DataFrame:
    """Totals pair weights over all groups (optionally per extra keys ``by``)."""
    return pairs.groupBy(*by, a, b).agg(F.sum(weight).cast("bigint").alias(out))


def pair_cooccurrence(
    df: DataFrame,
    keys: Sequence[str],
    item: str,
    order_col: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Weighted pair co-occurrence of ``item`` over groups ``keys``.

    ``by`` are keys among ``keys`` by which totals are kept apart (for
    example the month of the date). With ``order_col`` pairs are oriented by
    first appearance in each group instead of by name.
    """
    counts = count_group_items(df, keys, item, order_col=order_col)
    pairs = weighted_group_pairs(counts, keys, item, ordered_by_first=order_col is not None)
    return sum_pair_weights(pairs, by=by)
