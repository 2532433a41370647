"""Removing passages that repeat across a corpus.

A passage counts as repeated when a run of at least ``min_words`` words
occurs before: in an earlier document, or earlier in the same one without
overlap. All copies but the first are deleted. Passages may begin and end anywhere
in a line, so words and not lines are compared.

A word is deleted if it stands in a window of ``min_words`` words that occurs
before. Hashing every window of the corpus into a table would be costly, so
winnowing (Schleimer et al., "Winnowing: Local Algorithms for Document
Fingerprinting", 2003) first finds the windows that can have a copy:

1. every short run of words is hashed, and the smallest hash in a window is the
   window's fingerprint. Neighbouring windows mostly have the same one, and
   copies of a window always do;
2. only windows whose fingerprint another document has, or the same one has again
   further on, are hashed whole;
3. the first document of each window hash keeps the window, all others lose it.
   Each document is also compared with itself.

A window is compared with the first document only, never with all others, so a
passage that a third of all documents share costs a few rows per copy.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.rows import set_aside
from contrail.sources.writers import stored

MIN_WORDS = 50
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_MIX = np.uint64(0x9E3779B97F4A7C15)
_CODES = np.frombuffer(hashlib.shake_128(b"words").digest(8 * 256), "<u8").astype(np.uint64)
_CODES[list(b" \t\n\v\f\r")] = 0
_BLOCK = 1 << 16  # bytes hashed at once, as their codes take many times the memory


def run_length(min_words: int) -> int:
    """Words per hashed run: the greatest power of two within two thirds of a passage."""
    return 1 << (max(2 * min_words // 3, 1).bit_length() - 1)


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word: the sum of its bytes' codes, each times a power for its place."""
    blocks, done = [], 0
    while done < len(text):
        space = _SPACE.search(text, done + _BLOCK)
        end = space.start() if space else len(text)
        codes = _CODES[np.frombuffer(text, np.uint8, end - done, done)]
        inside = codes != 0
        starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
        if len(starts):
            sizes = np.diff(starts, append=len(codes))
            powers = np.full(sizes.max(), _MIX)
            places = np.arange(starts[0], len(codes)) - np.repeat(starts, sizes)
            codes = codes[starts[0] :] * np.multiply.accumulate(powers)[places]
            blocks.append(np.add.reduceat(codes, starts - starts[0]))
        done = end
    return np.concatenate(blocks) if blocks else np.empty(0, np.uint64)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ (left >> np.uint64(31))) * _MIX + right


def fingerprints(words: np.ndarray, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprint of every window of ``min_words`` words, and the hashes of all runs."""
    length = run_length(min_words)
    if len(words) < min_words:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    runs, step = words, 1
    while step < length:
        runs, step = _joined(runs[:-step], runs[step:]), 2 * step
    return _sliding_least(runs, min_words - length + 1).view(np.int64), runs


def distinct_fingerprints(least: np.ndarray, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Each fingerprint of a document once, and whether windows without overlap have it."""
    if not len(least):
        return least, np.empty(0, bool)
    changes = np.flatnonzero(least[1:] != least[:-1])
    starts, ends = np.append(0, changes + 1), np.append(changes, len(least) - 1)
    order = np.argsort(least[starts], kind="stable")
    values = least[starts[order]]
    new = np.append(True, values[1:] != values[:-1])
    return values[new], ends[order[np.append(new[1:], True)]] - starts[order[new]] >= min_words


def repeats_itself(hashes: np.ndarray, at: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """Which of a document's windows, given in order, begin after the end of their first copy."""
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    return at - at[first[which]] >= min_words


def window_hashes(runs: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """A hash of every whole window, from the hashes of runs that cover it."""
    length = run_length(min_words)
    last = min_words - length
    count = len(runs) - last
    hashes = runs[:count]
    for at in [*range(length, last, length), last]:
        hashes = _joined(hashes, runs[at : at + count])
    return hashes.view(np.int64)


def word_ranges(windows: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, int]]:
    """Word ranges that windows cover together, from the positions of their first words."""
    windows = np.unique(windows)
    gaps = np.flatnonzero(np.diff(windows) > min_words)
    starts, ends = windows[[0, *(gaps + 1)]], windows[[*gaps, -1]] + min_words
    return list(zip(starts.tolist(), ends.tolist(), strict=True))


def drop_words(text: bytes, ranges: list[tuple[int, int]]) -> bytes:
    """The text without some ranges of words and one white space next to each."""
    words = [match.span() for match in _WORD.finditer(text)] if ranges else []
    kept, done = [], 0
    for first, last in ranges:
        start, end = words[first][0], words[last - 1][1]
        if end < len(text) and text[start - 1 : start] in (b"", b"\n"):
            end += 1
        elif start > done:
            start -= 1
        kept.append(text[done:start])
        done = end
    return b"".join([*kept, text[done:]])


def repeated_windows(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``id, version, windows``: where windows begin that occurred before, for documents that have any.

    ``docs`` has ``id, version, text``; ``version`` tells apart rows with the same id.
    """
    id_type = docs.schema["id"].dataType.simpleString()

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.slice(low, 1000)
                found = [
                    distinct_fingerprints(fingerprints(word_hashes(t.as_py() or b""), min_words)[0], min_words)
                    for t in part.column(2).cast(pa.binary())
                ]
                owner = pa.array(np.repeat(np.arange(len(part)), [len(own) for own, _ in found]))
                columns = [np.concatenate(column) for column in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(owner), part.column(1).take(owner), *map(pa.array, columns)],
                    names=["id", "version", "fingerprint", "again"],
                )

    schema = f"id {id_type}, version long, fingerprint long, again boolean"
    marks = stored(docs.select("id", "version", "text").mapInArrow(mark, schema), "fingerprints")
    document = F.xxhash64("id", "version")
    shared = marks.groupBy("fingerprint").agg(
        F.min(document).alias("one"), F.max(document).alias("other"), F.max("again").alias("again")
    )
    shared = stored(shared.filter("one <> other or again").select("fingerprint"), "shared_fingerprints")
    marks = marks.join(shared.hint("shuffle_hash"), "fingerprint", "left_semi")
    marks = marks.groupBy(F.col("id").alias("_id"), F.col("version").alias("_version"))
    marks = marks.agg(F.collect_set("fingerprint").alias("marks"))
    # Numbers in the order of the documents, so that the first one is found with plain numbers.
    marks = stored(marks.orderBy("_id", "_version").withColumn("number", F.monotonically_increasing_id()), "marked_documents")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, text, own in zip(batch.column(0), batch.column(1).cast(pa.binary()), batch.column(2), strict=True):
                least, runs = fingerprints(word_hashes(text.as_py()), min_words)
                at = np.flatnonzero(np.isin(least, own.values.to_numpy()))
                hashes = window_hashes(runs, min_words)[at]
                again = repeats_itself(hashes, at, min_words)
                columns = [np.full(len(at), number.as_py()), at, hashes, again]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["number", "at", "window", "again"])

    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version"))
    windows = docs.join(marks.hint("shuffle_hash"), same).select("number", "text", "marks")
    windows = stored(windows.mapInArrow(cut, "number long, at long, window long, again boolean"), "windows")
    first = windows.groupBy("window").agg(F.min("number").alias("first"), F.max("number").alias("last"))
    first = stored(first.filter("first < last").select("window", "first"), "first_windows")
    others = windows.filter("not again").join(first.hint("shuffle_hash"), "window").filter("number > first")
    later = others.select("number", "at").union(windows.filter("again").select("number", "at"))
    later = later.groupBy("number").agg(F.collect_set("at").alias("windows"))
    return marks.join(later, "number").select(F.col("_id").alias("id"), F.col("_version").alias("version"), "windows")


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """``docs`` with repeated passages removed from the text, and ``removed_words``.

    Documents are ordered by id; the first copy of a passage stays, and later
    ones go, also those in the same document. Every row
    and column is kept: a document that only repeats others ends with an
    empty text, a NULL text stays NULL. Rows that are equal in id and text
    count as one document and stay equal. A column ``removed_words`` that
    ``docs`` already has is replaced.
    """
    version = F.xxhash64(F.col(text_col))
    named = docs.select(F.col(id_col).alias("id"), version.alias("version"), F.col(text_col).alias("text"))
    found = stored(repeated_windows(named, min_words), "repeated_windows")
    found = found.select(F.col("id").alias("_id"), F.col("version").alias("_version"), F.col("windows").alias("_windows"))

    @F.arrow_udf("struct<text: string, removed: long>")
    def cleaned(texts: pa.Array, windows: pa.Array) -> pa.Array:
        done, removed = [], []
        for text, own in zip(texts.cast(pa.binary()), windows, strict=True):
            text = text.as_py()
            ranges = word_ranges(own.values.to_numpy(), min_words) if own.is_valid else []
            done.append(text and drop_words(text, ranges).decode())
            removed.append(sum(end - start for start, end in ranges))
        return pa.StructArray.from_arrays([pa.array(done, pa.string()), pa.array(removed, pa.int64())], names=["text", "removed"])

    rows, back = set_aside(docs.drop("removed_words"), id_col, text_col)
    # The windows are hashed per partition, so that long texts are dealt but never sorted.
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (version == F.col("_version"))
    joined = rows.join(found.hint("shuffle_hash"), same, "left")
    # Only texts with repeated windows are sent to Python.
    joined = joined.withColumn("_cleaned", cleaned(F.when(F.col("_windows").isNotNull(), F.col(text_col)), F.col("_windows")))
    text = F.when(F.col("_windows").isNull(), F.col(text_col)).otherwise(F.col("_cleaned.text"))
    removed = F.when(F.col("_windows").isNull(), 0).otherwise(F.col("_cleaned.removed"))
    return joined.withColumns({text_col: text, "removed_words": removed.cast("long")}).select(*back, "removed_words")
