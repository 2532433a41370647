"""Exact token totals for every context limit from a histogram of document lengths.

The corpus is reduced to one row per distinct length. Suffix sums over that
histogram then answer how many documents reach a limit and how many tokens
remain when documents are cut there, without reading the corpus again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.tokens import token_count
from contrail.sources.writers import stored

BLOCK = 1024  # lengths per partial sum


def length_histogram(docs: DataFrame, definition: str, text_col: str = "text") -> DataFrame:
    """``n_tokens, documents``: how many documents have each encoded length (NULL texts: 0)."""
    lengths = docs.select(token_count(F.col(text_col), definition).alias("n_tokens"))
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))


def with_suffix_sums(histogram: DataFrame) -> DataFrame:
    """Adds what a context limit of each length means for the whole corpus.

    * ``documents_reaching``: documents with at least that many tokens;
    * ``share_below``: share of documents that are shorter, so the quantile ``q`` is
      the greatest length whose share is at most ``q``;
    * ``total_tokens``: tokens of all documents, uncut;
    * ``truncated_tokens``: tokens left when every document is cut at that length.

    Between two lengths of the table ``documents_reaching`` is that of the
    next one, so totals for any other limit follow exactly; see
    :func:`truncated_total`. Sums are taken per block of lengths and then over
    the blocks, so no task sees the whole histogram.
    """
    tokens = F.col("n_tokens") * F.col("documents")
    histogram = stored(histogram, "length_histogram")  # read twice, encoded once
    rows = histogram.withColumn("block", F.floor(F.col("n_tokens") / BLOCK)).withColumn("tokens", tokens)
    blocks = rows.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    after = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    later = blocks.select(
        "block",
        _or_zero(F.sum("d").over(after)).alias("later_documents"),
        _or_zero(F.sum("t").over(after)).alias("later_tokens"),
        F.sum("d").over(everything).alias("all_documents"),
        F.sum("t").over(everything).alias("total_tokens"),
    )
    inside = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    summed = rows.withColumn("inside_documents", F.sum("documents").over(inside)).withColumn(
        "inside_tokens", F.sum("tokens").over(inside)
    )
    reaching = F.col("later_documents") + F.col("inside_documents")
    in_reaching = F.col("later_tokens") + F.col("inside_tokens")
    return summed.join(later, "block").select(
        "n_tokens",
        "documents",
        reaching.alias("documents_reaching"),
        (1 - reaching / F.col("all_documents")).alias("share_below"),
        "total_tokens",
        (F.col("total_tokens") - in_reaching + reaching * F.col("n_tokens")).alias("truncated_tokens"),
    )


def truncated_total(histogram: DataFrame, limit: int) -> int:
    """Tokens of the corpus when every document is cut after ``limit`` tokens."""
    kept = F.least("n_tokens", F.lit(limit)) * F.col("documents")
    return histogram.agg(F.sum(kept)).first()[0] or 0


def _or_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))
