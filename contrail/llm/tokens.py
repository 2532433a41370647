"""Encoding texts with a tokenizer file, in batches inside Spark tasks.

The tokenizer must work word by word in lower case: white space separates
tokens and is dropped, and punctuation at a word's end forms tokens of its own.
Then a text's ids are the ids of its words, and each worker process encodes a
word once and remembers it, without the punctuation behind it. Special tokens that stand in a text keep their
own ids, as the tokenizer gives them; they are looked for before case and
borders of words count.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

TOKENIZER_FILE = "word_bpe_49k.json"
REMEMBERED_WORDS = 1_000_000  # per worker process; about 150 bytes each
_BYTES_AT_ONCE = 12_000_000  # texts encoded together; more share more words but take more memory

_CLOSING = ".,;:!?|*#$%&"
_LETTER_OR_DIGIT = np.array([bytes([byte]).isalnum() for byte in range(256)])

_LATIN_WORD = re.compile("[a-zß-öø-ſ]+")
# The characters that stand for the bytes 0x80 to 0xA0 and 0xAD in tokenizer files.
_BYTE_CHARACTERS = {byte: 0x122 + n for n, byte in enumerate([*range(0x80, 0xA1), 0xAD])}

_encoders: dict[int, WordEncoder] = {}


def tokenizer_json(path: str | None = None) -> str:
    """The content of a tokenizer file, read once and sent to the tasks with the function.

    Without a path, the file :data:`TOKENIZER_FILE` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)).read_text(encoding="utf-8")


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True  # words in capitals may look like them in lower case
        special = {token.content.encode(): number for number, token in self._tokenizer.get_added_tokens_decoder().items()}
        self._special = {token: np.array([number], "<u4").tobytes() for token, number in special.items()}
        longest_first = sorted(map(re.escape, special), key=len, reverse=True)
        self._special_pattern = re.compile(b"(" + b"|".join(longest_first) + b")")
        self._special_start = os.path.commonprefix(list(special))
        self._known: dict[bytes, bytes] = {}

    @classmethod
    def shared(cls, definition: str) -> WordEncoder:
        """The encoder of this worker process; tasks that follow reuse its words."""
        key = hash(definition)
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = cls(definition)
        return _encoders[key]

    def encode(self, text: bytes) -> bytes:
        """Ids of a UTF-8 text as bytes; no special tokens are added."""
        parts = self._special_pattern.split(text) if self._special else [text]
        plain = self._encode_plain(pa.array(parts[::2], pa.binary()).view(pa.string())).to_pylist()
        return b"".join(self._special[part] if n % 2 else plain[n // 2] for n, part in enumerate(parts))

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Ids of every text of an array as binary values; none for NULL."""
        texts = texts.cast(pa.string()).fill_null("")
        # Most texts have no special token, and looking for its beginning is much faster than the pattern.
        if not self._special or not pc.any(marked := pc.match_substring(texts, self._special_start)).as_py():
            return self._encode_plain(texts)
        special = [self.encode(text) for text in texts.filter(marked).cast(pa.binary()).to_pylist()]
        plain = self._encode_plain(pc.if_else(marked, "", texts))
        return pc.replace_with_mask(plain, marked, pa.array(special, pa.binary()))

    def _encode_plain(self, texts: pa.StringArray) -> pa.BinaryArray:
        if not len(texts):
            return pa.array([], pa.binary())
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        # Arrow finds the distinct parts, so that each is looked up once and not at every place where it stands.
        parts = _word_parts(split.flatten()).dictionary_encode()
        distinct = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self._ids_of(distinct), pa.binary()).take(parts.indices)
        # The ids of a text's parts lie next to each other: only the borders of texts are set anew.
        _, borders, data = ids.buffers()
        borders = np.frombuffer(borders, np.int32)[2 * split.offsets.to_numpy()]
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(borders), data])

    def _ids_of(self, parts: list[bytes]) -> list[bytes]:
        found = list(map(self._known.get, parts))
        missing = [place for place, ids in enumerate(found) if ids is None]
        if len(self._known) + len(missing) > REMEMBERED_WORDS:
            self._known.clear()
        self._learn({parts[place] for place in missing})
        for place in missing:
            found[place] = self._known[parts[place]]
        return found

    def _learn(self, parts: set[bytes]) -> None:
        # Latin words in lower case pass the tokenizer's normalisation and splitting unchanged.
        texts = {p: p.decode() for p in parts}
        plain = [p for p, text in texts.items() if _LATIN_WORD.fullmatch(text) and text == text.lower()]
        other = list(parts.difference(plain))
        tokenize = self._tokenizer.model.tokenize
        spelled = (p.decode("latin-1").translate(_BYTE_CHARACTERS) if not p.isascii() else texts[p] for p in plain)
        self._known.update((p, _as_bytes([t.id for t in tokenize(s)])) for p, s in zip(plain, spelled, strict=True))
        if other:
            encoded = self._tokenizer.encode_batch_fast([texts[p] for p in other], add_special_tokens=False)
            self._known.update(zip(other, (_as_bytes(e.ids) for e in encoded), strict=True))


def in_slices(batch: pa.Array | pa.RecordBatch, texts: pa.Array) -> Iterator[pa.Array | pa.RecordBatch]:
    """Cuts a batch where its texts reach the size that is encoded at once."""
    size = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    bounds = [0, *(np.flatnonzero(np.diff(size // _BYTES_AT_ONCE)) + 1).tolist(), len(texts)]
    return (batch[low:high] for low, high in pairwise(bounds))


def _word_parts(words: pa.StringArray) -> pa.BinaryArray:
    """Two parts of every word: the word up to its last letter or digit and the punctuation behind.

    A word with other characters there stays whole, with an empty second part.
    """
    _, borders, data = words.buffers()
    borders = np.frombuffer(borders, np.int32)[words.offset :][: len(words) + 1]
    ends = borders[:-1] + pc.binary_length(pc.ascii_rtrim(words, _CLOSING)).to_numpy()
    last = np.frombuffer(data, np.uint8)[ends - 1] if borders[-1] else ends
    split = np.empty(2 * len(words) + 1, np.int32)
    split[::2] = borders
    split[1::2] = np.where((ends > borders[:-1]) & _LETTER_OR_DIGIT[last], ends, borders[1:])
    return pa.Array.from_buffers(pa.binary(), len(split) - 1, [None, pa.py_buffer(split), data])


def _as_bytes(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def token_count(text: Column, definition: str) -> Column:
    """Number of tokens of a text as a long; 0 for NULL."""

    @F.arrow_udf("long")
    def of_batch(texts: pa.Array) -> pa.Array:
        encoder = WordEncoder.shared(definition)
        sizes = [pc.binary_length(encoder.encode_batch(part)) for part in in_slices(texts, texts)]
        return pc.divide(pa.concat_arrays(sizes), 4).cast(pa.int64())

    return of_batch(text)
