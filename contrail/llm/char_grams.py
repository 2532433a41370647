"""Character n-grams of length one to three as indicator features.

Characters are folded to 64 symbols, so every n-gram has a small number of
its own and a text's distinct n-grams are found by marking a table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RICHNESS = (1 << 18) + (1 << 12) + (1 << 6)
TABLE_SIZE = _RICHNESS + (1 << 12)
_CODE_POINTS = 0x110000
_SLICES = 32


def letter_symbols() -> np.ndarray:
    """Folds letters of either case to 1-63 and everything else to 0.

    a-z are 1-26. Other letters share 36 symbols by code point, which keeps the
    neighbouring letters of one alphabet apart.
    """
    table = np.zeros(_CODE_POINTS, np.uint8)
    for point in range(_CODE_POINTS):
        if (char := chr(point)).isalpha():
            low = ord(char.lower()[0])
            table[point] = low - 96 if 97 <= low <= 122 else 27 + low % 36
    return table


def layout_symbols() -> np.ndarray:
    """Folds characters to a-z, capital, other character, digit, white space, line end and punctuation marks."""
    table = np.full(_CODE_POINTS, 27, np.uint8)
    table[97:123] = np.arange(26) + 1
    table[65:91] = 28
    table[48:58] = 29
    table[:33] = 30
    table[10] = 31
    marks = [p for p in range(33, 127) if not chr(p).isalnum()]
    table[marks] = 32 + np.arange(len(marks)) % 32
    return table


class GramMarker:
    """Finds the distinct n-grams of one text after the other.

    With ``richness``, one more indicator tells how many distinct n-grams a text
    of that length has, both in steps of a logarithm. Texts that repeat
    themselves have few.
    """

    def __init__(self, symbols: np.ndarray, richness: bool = False) -> None:
        self._symbols = symbols
        self._richness = richness
        self.seen = np.zeros(TABLE_SIZE, bool)

    def mark(self, text: str) -> bool:
        """Marks the text's n-grams in ``seen``; false if all its characters fold to 0."""
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        symbols = self._symbols[points]
        self.seen.fill(False)
        one = symbols.astype(np.int32)
        two = (one[:-1] << 6) | one[1:]
        self.seen[(two[:-1] << 6) | one[2:]] = True
        self.seen[two + (1 << 18)] = True
        self.seen[one + (1 << 18) + (1 << 12)] = True
        if self._richness:
            length, distinct = np.log2([len(one) + 1, np.count_nonzero(self.seen) + 1])
            self.seen[_RICHNESS + 64 * min(int(length), 63) + min(int(3 * distinct), 63)] = True
        return bool(symbols.any())


def labelled_grams(
    docs: DataFrame, labels: DataFrame, symbols: np.ndarray, per_label: int, richness: bool = False
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Labels and distinct n-grams of a sample of at most ``per_label`` documents for each label.

    ``docs`` has ``doc_id, text``, ``labels`` has ``doc_id, label``. The sample
    is chosen by a hash of the id; whole texts are read inside the tasks.
    """
    turn = F.xxhash64("doc_id")
    # Each label is dealt into slices, so that one that most rows have is not sorted in one task.
    order = Window.partitionBy("label", F.pmod(turn, F.lit(_SLICES))).orderBy(turn, "doc_id")
    chosen = labels.dropna().withColumn("place", F.row_number().over(order))
    chosen = chosen.filter(F.col("place") <= max(per_label // _SLICES, 1))

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marker = GramMarker(symbols, richness)
        for batch in batches:
            for row, text in enumerate(batch.column(1)):
                if marker.mark(text.as_py() or ""):
                    grams = np.flatnonzero(marker.seen).astype(np.int32)
                    label = batch.column(0).slice(row, 1)
                    yield pa.RecordBatch.from_arrays([label, pa.array([grams])], names=["label", "grams"])

    kind = labels.schema["label"].dataType.simpleString()
    # At most per_label rows for each label.
    sample = docs.join(F.broadcast(chosen.drop("place")), "doc_id").select("label", "text")
    rows = sample.mapInArrow(extract, f"label {kind}, grams array<int>").toPandas()
    return rows["label"].to_numpy(), list(rows["grams"])


def remainder(id_col: Column, parts: int) -> Column:
    """A stable part number of an id, by CRC-32 of its decimal text."""
    return F.crc32(id_col.cast("string").cast("binary")) % parts
