"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, folder)``, works on all documents that the one
before kept, and returns the columns of ``documents``; the last one returns
the pieces of the packed sequences. Any further columns are carried along,
whatever their names. NULL and empty texts are documents like any other, and
repeated rows stay repeated unless a stage says otherwise. An empty table gives
an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.jobs import END_OF_DOCUMENT, quality_labels
from contrail.llm.mixing import fair_mix
from contrail.llm.near_duplicates import near_duplicate_groups
from contrail.llm.packing import pack_documents
from contrail.llm.quality_model import score_quality
from contrail.llm.repeated_passages import remove_repeated_passages
from contrail.llm.rows import set_aside
from contrail.llm.tokens import tokenizer_json
from contrail.llm.words import first_words, word_count
from contrail.sources.tables import read_table
from contrail.sources.writers import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    rows, columns = set_aside(docs, "doc_id", "text")
    return score_quality(rows, quality_labels(spark, folder)).filter("score >= 0.5").select(*columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deletes passages that occur before; ``n_chars`` follows the text."""
    rows, columns = set_aside(docs, "doc_id", "text", "n_chars")
    cleaned = remove_repeated_passages(rows)
    length = F.when(F.col("removed_words") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length.cast("long")).select(*columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies.

    Rows that repeat its id and text count once; different texts under one id all stay.
    """
    groups = near_duplicate_groups(docs).filter(F.col("doc_id").eqNullSafe(F.col("component")))
    kept = stored(groups.groupBy(F.col("doc_id").alias("kept")).count(), "kept_documents")
    once, repeated = kept.filter("count = 1").hint("shuffle_hash"), kept.filter("count > 1")
    single = docs.join(once, docs["doc_id"].eqNullSafe(once["kept"]), "left_semi")
    # Only texts whose id repeats are compared, which are few.
    several = docs.join(repeated, docs["doc_id"].eqNullSafe(repeated["kept"]), "left_semi")
    return single.union(several.dropDuplicates(["doc_id", "text"]))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes each document as often as its source's share asks for, one row per copy.

    The copy in which the share of its source ends is cut after the word that is due.
    """
    size = word_count(F.col("text"))
    mixed = fair_mix(docs.select("doc_id", "source", size.alias("size"))).filter("taken > 0")
    # Rows that repeat are taken alike.
    keys = [F.col("doc_id").alias("taken_id"), F.col("size").alias("taken_size")]
    taken = stored(mixed.groupBy(*keys).agg(F.max("taken").alias("taken")), "taken_words")
    rows, columns = set_aside(docs, "doc_id", "text", "n_chars")
    found = rows.withColumn("size", size).join(
        taken.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("taken_id")) & (F.col("size") == F.col("taken_size"))
    )
    copies = F.sequence(F.lit(0).cast("long"), F.floor((F.col("taken") - 1) / F.col("size")))
    left = F.col("taken") - F.col("copy") * F.col("size")
    cut = F.when(left < F.col("size"), first_words(F.col("text"), left.cast("int")))
    found = found.withColumn("copy", F.explode(copies)).withColumn("cut", cut)
    found = found.withColumn("n_chars", F.when(F.col("cut").isNull(), F.col("n_chars")).otherwise(F.length("cut")).cast("long"))
    return found.withColumn("text", F.coalesce("cut", "text")).select(*columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents into sequences next to documents they share words with."""
    return pack_documents(docs, tokenizer_json(), END_OF_DOCUMENT)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_passages),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of a folder; each stage's result is stored."""
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, folder), f"pipeline_stage_{number}")
    return docs
