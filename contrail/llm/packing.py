"""Packing documents into training sequences next to documents they share words with.

Documents are encoded once and stored. The stored documents are read in
shards of bounded size; each task builds a BM25 inverted index of its shard,
with document frequencies counted over the whole corpus. A window is opened by
a seed document and filled with the seed's best unused neighbours; when
none is left, with the next unused document. A document that doesn't fit is
cut and its rest opens the next window, so every window but the last of a
shard is full. The last one is cut into sequences whose lengths are powers
of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.sources.writers import stored
from contrail.llm.tokens import WordEncoder, in_slices

WINDOW = 4096
SHARD_TOKENS = 4_000_000
K1, B = 1.2, 0.75
_SEQUENCES_PER_TASK = 33  # bits for a task's sequence numbers

PIECES = (
    "{id} long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


class ShardIndex:
    """A BM25 inverted index of one shard; terms are token ids."""

    def __init__(self, docs: list[np.ndarray], frequency: np.ndarray, n_docs: int, mean_length: float) -> None:
        self._idf = np.log1p((n_docs - frequency + 0.5) / (frequency + 0.5))
        counted = [np.unique(ids, return_counts=True) for ids in docs]
        self._terms = [terms for terms, _ in counted]
        sizes = np.array([len(terms) for terms in self._terms])
        terms = np.concatenate(self._terms)
        counts = np.concatenate([counts for _, counts in counted])
        owner = np.repeat(np.arange(len(docs)), sizes)
        length = np.repeat(np.array([len(ids) for ids in docs]), sizes)
        weight = self._idf[terms] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * length / mean_length))
        order = np.argsort(terms, kind="stable")
        self._owner, self._weight = owner[order], weight[order]
        terms = terms[order]
        self._starts = np.searchsorted(terms, np.arange(len(frequency) + 1))
        # Terms of more than an eighth of the documents have a row of weights, which adds up faster than a list.
        common = np.diff(self._starts) * 8 > len(docs)
        self._row = np.where(common, np.cumsum(common) - 1, -1)
        self._rows = np.zeros((common.sum(), len(docs)), np.float32)
        listed = common[terms]
        self._rows[self._row[terms[listed]], self._owner[listed]] = self._weight[listed]

    def _postings(self, values: np.ndarray, terms: np.ndarray) -> np.ndarray:
        return np.concatenate([values[:0], *[values[self._starts[t] : self._starts[t + 1]] for t in terms]])

    def neighbours(self, seed: int, unused: np.ndarray) -> Iterator[int]:
        """Unused documents that share a term with the seed, best first."""
        terms = self._terms[seed]
        rows = self._row[terms]
        listed = terms[rows < 0]
        score = np.bincount(self._postings(self._owner, listed), self._postings(self._weight, listed), len(unused))
        score = score + self._rows[rows[rows >= 0]].sum(0)
        return _best_first(np.flatnonzero(unused & (score > 0)), score)


def _best_first(found: np.ndarray, score: np.ndarray, step: int = 32) -> Iterator[int]:
    """The numbers by falling score; only as many as are asked for get sorted, in growing steps."""
    while len(found):
        if len(found) > step:
            parted = np.argpartition(-score[found], step)
            best, found = found[parted[:step]], found[parted[step:]]
        else:
            best, found = found, found[:0]
        yield from best[np.lexsort((best, -score[best]))].tolist()
        step *= 8


def fill_windows(docs: list[np.ndarray], index: ShardIndex, window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(doc, start, length, sequence, offset)`` that hold every token once."""
    unused = np.ones(len(docs), bool)
    waiting = iter(range(len(docs)))
    neighbours: Iterator[int] = iter(())
    pieces, sequence, used = [], 0, 0
    for _ in docs:
        doc = next((d for d in neighbours if unused[d]), None) if used else None
        if doc is None:
            doc = next(d for d in waiting if unused[d])
        unused[doc] = False
        opened, start = not used, 0
        while start < len(docs[doc]):
            length = min(window - used, len(docs[doc]) - start)
            pieces.append((doc, start, length, sequence, used))
            start, used = start + length, used + length
            if used == window:
                sequence, used, opened = sequence + 1, 0, True
        if opened and used:
            neighbours = index.neighbours(doc, unused)
    return _cut_last(pieces, sequence, used)


def _cut_last(pieces: list, sequence: int, used: int) -> list:
    """Cuts a last window that isn't full into sequences whose lengths are powers of two."""
    whole = [p for p in pieces if p[3] < sequence]
    bounds = [0]
    while bounds[-1] < used:
        bounds.append(bounds[-1] + (1 << (used - bounds[-1]).bit_length() - 1))
    for doc, start, length, _, offset in pieces[len(whole) :]:
        for part, (low, high) in enumerate(zip(bounds, bounds[1:], strict=False)):
            first, last = max(low, offset), min(high, offset + length)
            if first < last:
                whole.append((doc, start + first - offset, last - first, sequence + part, first - low))
    return whole


def encode_documents(docs: DataFrame, definition: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """``id_col, ids``: the ids of every text and the end id, as little-endian unsigned 32-bit numbers."""
    end = pa.scalar(np.array([end_id], "<u4").tobytes(), pa.binary())

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(definition)
        for batch in batches:
            for names, texts in (part.columns for part in in_slices(batch, batch.column(1))):
                ids = pc.binary_join_element_wise(encoder.encode_batch(texts), end, b"")
                yield pa.RecordBatch.from_arrays([names, ids], names=[id_col, "ids"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(encode, f"`{id_col}` long, ids binary")


def document_frequencies(encoded: DataFrame, vocabulary: int) -> tuple[np.ndarray, int, float]:
    """In how many documents each token id occurs, the number of documents and their mean length."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, docs, tokens = np.zeros(vocabulary, np.int64), 0, 0
        for batch in batches:
            for ids in batch.column(0):
                seen = np.frombuffer(ids.as_py(), "<u4")
                found[np.unique(seen)] += 1
                docs, tokens = docs + 1, tokens + len(seen)
        terms = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*terms, -1, -2], pa.int64()), pa.array([*found[terms], docs, tokens], pa.int64())],
            names=["term", "n"],
        )

    # At most one row per token id reaches the driver.
    counts = encoded.select("ids").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    totals = dict(counts.toPandas().itertuples(index=False, name=None))
    docs, tokens = int(totals.pop(-1, 0)), int(totals.pop(-2, 0))
    frequency = np.zeros(vocabulary, np.int64)
    frequency[list(totals)] = list(totals.values())
    return frequency, docs, tokens / max(docs, 1)


def pack_documents(
    docs: DataFrame,
    definition: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Packs all documents; returns one row per piece of a document in a sequence.

    ``start`` counts the document's ids before the piece, ``ids`` holds the
    piece's ids as little-endian unsigned 32-bit numbers, ``doc_tokens`` is the
    document's length with its end id, and ``offset`` the piece's place in
    sequence ``sequence_id``. A NULL or empty text is its end id alone.
    Repeated rows are packed once each; an empty table gives an empty result.
    """
    from tokenizers import Tokenizer

    vocabulary = max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1)
    encoded = stored(encode_documents(docs, definition, end_id, id_col, text_col), "encoded")
    frequency, n_docs, mean_length = document_frequencies(encoded, vocabulary)
    schema = PIECES.format(id=f"`{id_col}`")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        sequence = TaskContext.get().partitionId() << _SEQUENCES_PER_TASK
        for names, shard in _shards(batches, shard_tokens):
            pieces = fill_windows(shard, ShardIndex(shard, frequency, n_docs, mean_length), window)
            for low in range(0, len(pieces), 2000):
                yield _piece_batch(pieces[low : low + 2000], names, shard, sequence, id_col)
            sequence += pieces[-1][3] + 1

    return encoded.mapInArrow(pack, schema)


def _shards(batches: Iterable[pa.RecordBatch], limit: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    names, shard, held = [], [], 0
    for batch in batches:
        for name, ids in zip(*batch.columns, strict=True):
            names.append(name.as_py())
            shard.append(np.frombuffer(ids.as_py(), "<u4"))
            held += len(shard[-1])
            if held >= limit:
                yield names, shard
                names, shard, held = [], [], 0
    if shard:
        yield names, shard


def _piece_batch(pieces: list, names: list, shard: list[np.ndarray], sequence: int, id_col: str) -> pa.RecordBatch:
    columns = {
        id_col: [names[doc] for doc, *_ in pieces],
        "start": [start for _, start, *_ in pieces],
        "length": [length for _, _, length, *_ in pieces],
        "ids": pa.array([shard[doc][start : start + length].tobytes() for doc, start, length, *_ in pieces], pa.binary()),
        "doc_tokens": [len(shard[doc]) for doc, *_ in pieces],
        "sequence_id": [sequence + number for *_, number, _ in pieces],
        "offset": [offset for *_, offset in pieces],
    }
    arrays = [c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns.values()]
    return pa.RecordBatch.from_arrays(arrays, names=list(columns))
