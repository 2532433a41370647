"""Finding secrets in every version of every document, scanning each content once.

A ledger in a shared folder remembers which contents were scanned with which
rule table. Contents are addressed by their SHA-256, so a file that is copied,
renamed or delivered again is not scanned again; a changed rule table has
another version and scans everything once more. Findings are joined back to
all paths that hold the content. Everything runs as Spark expressions.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sources.writers import stored


class SecretRule(NamedTuple):
    """A regular expression and the least length of the given group of a match."""

    kind: str
    pattern: str
    group: int
    least: int


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 16),
    SecretRule("hex", r"[0-9a-f]{32,}", 0, 32),
)

MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 30),
    SecretRule("url_login", r"[a-z]{2,10}://[^\x20\x09-\x0D/:@]+:[^\x20\x09-\x0D/:@]+@", 0, 1),
)

RULES = BASE_RULES + MORE_RULES
SPANS = "array<struct<start: int, rule: int, end: int, kind: string>>"


def rules_version(rules: tuple[SecretRule, ...] = RULES) -> str:
    """Changes whenever a rule changes."""
    return hashlib.sha256(repr([tuple(r) for r in rules]).encode()).hexdigest()[:16]


def rule_spans(text: Column, number: int, rule: SecretRule) -> Column:
    """Where the rule's leftmost matches lie, in characters; matches that are too short are dropped.

    Splitting at the pattern gives the text between the matches, so adding up
    the lengths of both gives the positions.
    """
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(
        F.split(text, rule.pattern).alias("before"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    none = F.array().cast(SPANS)

    def add(state: Column, m: Column) -> Column:
        start = state["at"] + F.length(m["before"])
        end = start + F.coalesce(F.length(m["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(number).alias("rule"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        found = F.when(F.length(m["value"]) >= rule.least, F.array(span)).otherwise(none)
        return F.struct(end.alias("at"), F.concat(state["spans"], found).cast(SPANS).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(rule.pattern), F.aggregate(matches, begin, add, lambda s: s["spans"])).otherwise(none)


def secret_spans(text: Column, rules: tuple[SecretRule, ...] = RULES) -> Column:
    """All matches of all rules, by start and then in the order of the rules."""
    return F.sort_array(F.concat(*[rule_spans(text, n, rule) for n, rule in enumerate(rules)]))


def read_ledger(spark: SparkSession, ledger: str, version: str) -> DataFrame:
    """``blob, spans`` of every content scanned with a rule version; empty for a new ledger."""
    schema = f"blob string, spans {SPANS}, rules string"
    try:
        found = spark.read.schema(schema).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        found = spark.createDataFrame([], schema)
    # Runs that scan the same content at the same time both add it, with equal spans.
    return found.filter(F.col("rules") == version).groupBy("blob").agg(F.first("spans").alias("spans"))


def scan_versions(
    versions: DataFrame, ledger: str, path_col: str = "doc_id", text_col: str = "text", rules: tuple[SecretRule, ...] = RULES
) -> DataFrame:
    """Scans contents the ledger doesn't know and returns ``path_col, blob, spans`` for every row.

    NULL texts count as empty. Repeated rows stay repeated, and an empty table gives an
    empty result. The scan is
    appended to the ledger as one write, so a run that is stopped before its
    end adds nothing, and the next one scans what is missing.
    """
    spark, version = versions.sparkSession, rules_version(rules)
    text = F.coalesce(F.col(text_col), F.lit(""))
    contents = versions.select(F.col(path_col).alias("path"), F.sha2(text, 256).alias("blob"), text.alias("text"))
    paths = stored(contents.select("path", "blob"), "content_addresses")
    # One path stands for all copies of a content.
    unseen = paths.groupBy("blob").agg(F.min("path").alias("path"))
    unseen = stored(unseen.join(read_ledger(spark, ledger, version), "blob", "left_anti"), "unseen_contents")
    c, u = contents.alias("c"), unseen.hint("shuffle_hash").alias("u")
    new = c.join(u, F.col("c.path").eqNullSafe(F.col("u.path")) & (F.col("c.blob") == F.col("u.blob")), "left_semi")
    scanned = new.select("blob", secret_spans(F.col("text"), rules).alias("spans"), F.lit(version).alias("rules"))
    # The same path can hold a content twice.
    scanned.dropDuplicates(["blob"]).write.mode("append").parquet(ledger)
    # Stored, so that Spark can split the join where very many paths hold one content.
    known = stored(read_ledger(spark, ledger, version), "known_contents")
    return paths.join(known, "blob").select(F.col("path").alias(path_col), "blob", "spans")


def count_spans(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
