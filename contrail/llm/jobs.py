"""The corpus operators applied to whole stored tables; one function of (spark, folder) per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import (
    byte_pairs,
    centroids,
    language_id,
    mixing,
    near_duplicates,
    near_vectors,
    packing,
    quality_model,
    quality_rules,
    repeated_passages,
    secrets,
    token_counts,
)
from contrail.llm.char_grams import remainder
from contrail.llm.tokens import tokenizer_json
from contrail.llm.words import word_count
from contrail.session import work_path
from contrail.sources.tables import read_table

END_OF_DOCUMENT = 2  # the id that closes every packed document


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and component of near copies per document (three-word shingles, two bits)."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))
    code = F.lpad(F.lower(F.hex("code")), 16, "0")
    return groups.select("doc_id", code.alias("fingerprint"), F.col("component").alias("component_id"))


def predict_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = remainder(F.col("doc_id"), 4) == 2
    labels = docs.filter(~held_out).select("doc_id", F.col("lang").alias("label"))
    found = language_id.identify_languages(docs, labels)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, label`` of the quality labels to learn from; a third of the documents is held out."""
    labels = read_table(spark, folder, "labels").filter(remainder(F.col("doc_id"), 3) != 1)
    return labels.select("doc_id", F.col("quality").alias("label"))


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document and whether its label was held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = quality_model.score_quality(docs, quality_labels(spark, folder))
    held_out = remainder(F.col("doc_id"), 3) == 1
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    )


def check_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol, line and repetition counts per document and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality_rules.apply_quality_rules(docs).drop("text")


def find_document_secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Where secrets lie in every document: counts of the base kinds, their digest, and all spans.

    With the same ``ledger`` folder on every call, only texts that no earlier call saw are scanned.
    """
    docs = read_table(spark, folder, "documents")
    found = secrets.scan_versions(docs, ledger or work_path(spark, "secret_ledger"))
    base = F.filter("spans", lambda s: s["rule"] < len(secrets.BASE_RULES))
    counts = [
        secrets.count_spans(F.col("spans"), rule.kind).alias(f"n_{rule.kind}") for rule in secrets.BASE_RULES
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(secrets.span_text(base), 256).alias("base_sha256"),
        secrets.span_text(F.col("spans")).alias("spans"),
    )


def pack_training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of up to 4096 tokens."""
    docs = read_table(spark, folder, "documents")
    pieces = packing.pack_documents(docs, tokenizer_json(), END_OF_DOCUMENT)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def drop_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 50 words or more that occur before."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeated_passages(docs)


def count_tokens_by_context(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens of the corpus for every context limit, from exact encoded lengths."""
    docs = read_table(spark, folder, "documents")
    return token_counts.with_suffix_sums(token_counts.length_histogram(docs, tokenizer_json()))


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources with weights 1, 2, 3 takes."""
    docs = read_table(spark, folder, "documents")
    mixed = mixing.fair_mix(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "mix_start")


def find_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    return near_vectors.nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def round_trip_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-pair token ids of every document and the text they decode to, as counts and digests."""
    definition = byte_pairs.byte_tokenizer_json()
    docs = read_table(spark, folder, "documents")
    both = docs.select("doc_id", byte_pairs.encode_and_decode(F.col("text"), definition).alias("both"))
    return both.select("doc_id", "both.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding among 16, its squared distance to the centroid, and the sums of distances."""
    assigned, found = centroids.cluster_vectors(read_table(spark, folder, "embeddings"))
    return centroids.with_inertia(assigned, found).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
