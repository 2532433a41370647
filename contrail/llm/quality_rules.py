"""Quality rules over word, symbol, stop-word and line ratios.

:data:`RULES` is a table of thresholds. It is compiled into Spark expressions
over one projection of the documents: no user functions, no shuffle, and each
text is read once.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.words import WHITE_SPACE, word_array

SYMBOLS = "#*$%&|<>"

# Frequent function words in English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with in is it for on as are by this "
    "der die das und ist von den zu mit nicht ein für auf "
    "le la les de des et un une que qui dans pour est "
    "el los las y en por con una para del se no"
).split()


class Rule(NamedTuple):
    """Keeps a document whose ``measure`` lies between ``least`` and ``most``."""

    measure: str
    least: float
    most: float


RULES = (
    Rule("mean_word_chars", 2.0, 12.0),
    Rule("symbols_per_word", 0.0, 0.2),
    Rule("stop_word_share", 0.05, 1.0),
    Rule("duplicate_line_share", 0.0, 0.5),
)

# Limits that hold whatever the rule table says.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def count_characters(text: Column, characters: str) -> Column:
    """How often any of the characters occurs in the text."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def repeated_window_words(words: Column, length: int = 3) -> Column:
    """Words covered by runs of ``length`` words that occur twice or more in the array.

    Windows are compared by 64-bit hash. The hashes are sorted with their
    positions, so equal windows are neighbours and the cost stays near linear
    in the number of words, however often a window repeats.
    """
    hashes = F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, length)]))
    windows = F.slice(hashes, 1, F.greatest(F.size(words) - (length - 1), F.lit(0)))

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _once(placed, _covered_positions)

    def _covered_positions(placed: Column) -> Column:
        repeated = F.filter(
            placed,
            lambda p, i: (p["h"] == F.get(placed, i + 1)["h"]) | (p["h"] == F.get(placed, i - 1)["h"]),
        )
        starts = F.transform(repeated, lambda p: F.sequence(p["i"], p["i"] + (length - 1)))
        return F.size(F.array_distinct(F.flatten(starts)))

    return _once(
        windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w))
    ).cast("long")


def _once(value: Column, use) -> Column:
    """Applies ``use`` to a value that is computed only once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def document_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds the counts ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_stop_words``.

    Words are runs without ASCII white space. A line (split at line feeds)
    counts as duplicate when it has a word and equals an earlier line. NULL
    texts count as empty: all counts are 0.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    counted = docs.withColumn("_words", word_array(F.col(text_col))).withColumn("_lines", lines)
    return counted.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.translate(text, WHITE_SPACE, "")).cast("long"),
            "n_symbols": count_characters(text, SYMBOLS),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_repeat_words": repeated_window_words(F.col("_words")),
            "n_stop_words": F.size(F.filter("_words", lambda w: w.isin(STOP_WORDS))).cast("long"),
        }
    ).drop("_words", "_lines")


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """The rule table as one condition over the counts of :func:`document_measures`."""
    words = F.greatest("n_words", F.lit(1))
    measures = {
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_word_share": F.col("n_stop_words") / words,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }
    kept = F.lit(True)
    for rule in rules:
        kept = kept & measures[rule.measure].between(rule.least, rule.most)
    return kept


def apply_quality_rules(
    docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """Adds the counts, ``base_failed`` and ``kept`` to every document.

    ``base_failed``: under 50 words, or over half of the words in repeated
    three-word windows. ``kept``: not failed, and within every rule. A NULL or
    empty text fails.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT
    )
    measured = document_measures(docs, text_col)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & passes(rules))
