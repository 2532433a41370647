"""Grouping spelling variants of the words of a corpus.

Two words are near when one inserted, deleted or replaced letter turns one into
the other. Each word's possible edits are generated in its task and looked up in
Bloom filters of the whole vocabulary. Only edits that may be words are
shuffled, to a join with the vocabulary that removes the false positives.

A pair is found once: by deleting a letter of the longer word, or by putting a
later letter into the word that has the earlier one. Hashes of edits follow from
the word's own hash, so an edit costs a few operations on numbers and is only
written out when a filter knows it.

The filters are cut by word length and lie in one row of blocks, about four words
to a block. At most :data:`BLOCKS` blocks are broadcast at a time; a larger
vocabulary takes several passes, each with the words whose edits fall into its blocks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.sources.writers import stored

LETTERS = "a-zÀ-ÿ"  # after A-Z are lower-cased; at most 90 letters
BLOCKS = 1 << 22  # of 64 bits each, so 32 MB are broadcast at most
WORDS_PER_BLOCK = 4
LONGEST = 255  # longer words share filters

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
_HELD_WORDS = 250_000
_HELD_EDITS = 1 << 20


def count_words(docs: DataFrame, text_col: str, shortest: int) -> DataFrame:
    """``word, n``: runs of :data:`LETTERS` with at least ``shortest`` letters, counted over all texts."""
    pattern = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(words), pa.string()), pa.array(list(words.values()), pa.int64())], names=["word", "n"])

        words: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                # Lower-casing bytes leaves all letters but A-Z alone.
                words.update(pattern.findall((text.as_py() or b"").lower().decode()))
                if len(words) > _HELD_WORDS:
                    yield counted()
                    words.clear()
        yield counted()

    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Layout:
    """Where the filter of each word length lies in the row of blocks."""

    def __init__(self, words_by_length: dict[int, int]) -> None:
        self.starts = np.zeros(LONGEST + 1, np.int64)
        self.sizes = np.zeros(LONGEST + 1, np.int64)
        for length, words in words_by_length.items():
            self.sizes[length] = -(-words // WORDS_PER_BLOCK)
        self.starts[1:] = np.cumsum(self.sizes)[:-1]
        self.blocks = int(self.sizes.sum())

    def lengths_in(self, low: int, high: int) -> list[int]:
        """Word lengths whose filters have a part in these blocks."""
        return np.flatnonzero((self.sizes > 0) & (self.starts < high) & (self.starts + self.sizes > low)).tolist()

    def places(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The block of each hash and the four bits that it has there."""
        length = min(length, LONGEST)
        mixed = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(29)
        block = ((mixed >> np.uint64(32)) * np.uint64(self.sizes[length]) >> np.uint64(32)).astype(np.int64)
        bits = np.zeros(hashes.shape, np.uint64)
        for shift in (0, 6, 12, 18):
            bits |= np.uint64(1) << (mixed >> np.uint64(shift) & np.uint64(63))
        return block + self.starts[length], bits


def _letters_and_weights(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of words of one length, and each place's weight in their hashes."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1).astype(np.uint64)
    weights = np.full(letters.shape[1], np.uint64(_BASE))
    return letters, np.multiply.accumulate(weights)


def _same_length(batch: pa.RecordBatch) -> Iterator[tuple[int, list[str], np.ndarray]]:
    """Length, words and counts of the words of each length."""
    words = np.array(batch.column(0).to_pylist(), object)
    counts = batch.column(1).to_numpy()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        step = max(1, _HELD_EDITS // int(length) // 64)
        rows = np.flatnonzero(lengths == length)
        for low in range(0, len(rows), step):
            part = rows[low : low + step]
            yield int(length), words[part].tolist(), counts[part]


def bloom_blocks(vocabulary: DataFrame, layout: Layout, low: int, high: int) -> np.ndarray:
    """The filters' blocks from ``low`` to ``high``."""

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, words, _ in _same_length(batch):
                letters, weights = _letters_and_weights(words)
                block, bits = layout.places((letters * weights).sum(1), length)
                own = (block >= low) & (block < high)
                yield pa.RecordBatch.from_arrays([pa.array(block[own]), pa.array(bits[own].view(np.int64))], names=["block", "bits"])

    placed = vocabulary.select("word", "n").mapInArrow(place, "block long, bits long")
    # At most one row per block.
    found = placed.groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    blocks = np.zeros(high - low, np.uint64)
    blocks[found["block"].to_numpy() - low] = found["bits"].to_numpy().view(np.uint64)
    return blocks


def _edits(words: list[str], length: int, alphabet: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Place, new length, hashes and validity (word by letter) of all deletions and of replacements by later letters."""
    letters, weights = _letters_and_weights(words)
    parts = letters * weights
    before = np.cumsum(parts, axis=1)
    whole = before[:, -1]
    for at in range(length):
        if length > 1:
            # Of equal letters in a row only the first is deleted, as all give the same word.
            first = letters[:, at] != letters[:, at - 1] if at else np.ones(len(words), bool)
            yield at, length - 1, (before[:, at] - parts[:, at] + (whole - before[:, at]) * _INVERSE)[:, None], first[:, None]
        old = letters[:, at, None]
        yield at, length, whole[:, None] + (alphabet - old) * weights[at], alphabet > old


def possible_pairs(vocabulary: DataFrame, layout: Layout, alphabet: str, low: int, high: int) -> DataFrame:
    """``word, n, edit``: the edits of all words that the filters from block ``low`` to ``high`` know."""
    session = vocabulary.sparkSession.sparkContext
    filters = session.broadcast(bloom_blocks(vocabulary, layout, low, high))
    codes = np.array(sorted(map(ord, alphabet)), np.uint64)

    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = filters.value
        for batch in batches:
            for length, words, counts in _same_length(batch):
                for at, new_length, hashes, valid in _edits(words, length, codes):
                    if not layout.sizes[min(new_length, LONGEST)]:
                        continue
                    block, bits = layout.places(hashes, new_length)
                    valid = valid & (block >= low) & (block < high)
                    valid[valid] = (blocks[block[valid] - low] & bits[valid]) == bits[valid]
                    rows, letters = np.nonzero(valid)
                    new = [""] * len(rows) if new_length < length else [chr(codes[letter]) for letter in letters]
                    edits = [words[row][:at] + letter + words[row][at + 1 :] for row, letter in zip(rows, new, strict=True)]
                    if edits:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([words[row] for row in rows]), pa.array(counts[rows]), pa.array(edits)], names=["word", "n", "edit"]
                        )

    lengths = layout.lengths_in(low, high)
    own = F.least(F.length("word"), F.lit(LONGEST)).isin(lengths) | F.least(F.length("word") - 1, F.lit(LONGEST)).isin(lengths)
    return vocabulary.filter(own).select("word", "n").mapInArrow(probe, "word string, n long, edit string")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, near, near_n``: every pair of near words, once from each side. ``vocabulary`` has ``word, n``."""
    length = F.least(F.length("word"), F.lit(LONGEST))
    # At most one row per length up to LONGEST, and one per letter.
    layout = Layout(dict(map(tuple, vocabulary.groupBy(length).count().collect())))
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct()
    alphabet = "".join(row.letter for row in letters.collect())
    passes = [
        possible_pairs(vocabulary, layout, alphabet, low, min(low + BLOCKS, layout.blocks)) for low in range(0, max(layout.blocks, 1), BLOCKS)
    ]
    known = vocabulary.select(F.col("word").alias("edit"), F.col("n").alias("edit_n"))
    pairs = reduce(DataFrame.union, passes).join(known, "edit")
    sides = F.array(
        F.struct("word", F.col("edit").alias("near"), F.col("edit_n").alias("near_n")),
        F.struct(F.col("edit").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    return pairs.select(F.inline(sides))


def follow_to_roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for each ``word, form``: the last word that is reached from form to form.

    Every step doubles the way covered, so a chain of 64 words takes six.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    changed = True
    while changed:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        changed = not roots.filter("moved").isEmpty()
        roots = roots.drop("moved")
    return roots


def spelling_variants(docs: DataFrame, text_col: str = "text", shortest: int = 5, least: int = 3, ratio: int = 2) -> DataFrame:
    """Groups the words of all texts with their more frequent near words.

    Words are maximal runs of letters (A-Z, a-z and U+00C0 to U+00FF) with A-Z
    lower-cased, of at least ``shortest`` letters, that occur ``least`` times or more.
    Returns a row for each with

    * ``n``, its occurrences, and ``n_near``, the number of its near words;
    * ``form`` and ``form_n``: its most frequent near word (of equal ones the first in
      code-point order) if that occurs ``ratio`` times as often or more, else NULL;
    * ``root``: the word at the end of the chain of forms, or the word itself.

    NULL and empty texts have no words, repeated rows count again, other columns are
    ignored, and an empty table gives an empty result.
    """
    vocabulary = stored(count_words(docs, text_col, shortest).filter(F.col("n") >= least), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("word")))
    nearest = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    enough = -F.col("best.order") >= F.col("n") * ratio
    words = vocabulary.join(nearest, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, F.col("best.word")).alias("form"),
        F.when(enough, -F.col("best.order")).alias("form_n"),
    )
    words = stored(words, "word_forms")
    roots = follow_to_roots(words.filter("form IS NOT NULL"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
