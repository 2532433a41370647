"""Words as the corpus operators define them: runs without ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"


def word_array(text: Column) -> Column:
    """The words of a text in order; an empty array for NULL or blank texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    none = F.array().cast("array<string>")
    return F.when(trimmed == "", none).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for NULL."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    pieces = F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    return F.when(trimmed == "", 0).otherwise(pieces).cast("long")


def first_words(text: Column, count: Column) -> Column:
    """The text up to its word number ``count``, without the white space around."""
    text = F.ltrim(text, F.lit(WHITE_SPACE))
    rest = F.get(F.split(text, r"[\x20\x09-\x0D]+", count + 1), count)
    return F.rtrim(F.left(text, F.length(text) - F.coalesce(F.length(rest), F.lit(0))), F.lit(WHITE_SPACE))
