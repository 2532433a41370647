"""Exact byte-pair encoding in linear time, and decoding, inside Spark tasks.

A text is cut into pieces of letters, numbers, other signs and white space, as
byte-level tokenizer files prescribe. A piece is encoded without merging pairs
step by step. One Aho-Corasick pass finds every token in it. Then tokens are
laid from left to right, longest first. A token may follow another one only if
merging the bytes of both gives just these two again; a table remembers which
pairs are compatible. Where no token fits, the last one is taken back and the next shorter
one tried. A row of tokens whose neighbours are all compatible is the
encoding that merging gives, and it is the only one up to its end. So no
token is tried twice at the same place.

Decoding copies each token's bytes from one buffer with a table of offsets.
"""

from __future__ import annotations

import json
import os
import re
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

TOKENIZER_FILE = "byte_bpe_50k.json"
REMEMBERED_PIECES = 300_000  # per worker process; about 200 bytes each
REMEMBERED_PAIRS = 500_000  # per worker process; about 100 bytes each

_WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_NEVER = 1 << 62

_shared: dict[type, tuple[int, object]] = {}


def byte_tokenizer_json(path: str | None = None) -> str:
    """The content of a byte-level tokenizer file; by default :data:`TOKENIZER_FILE` in ``TOKENIZER_DIR``."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)).read_text(encoding="utf-8")


def _byte_characters() -> dict[str, int]:
    """The printable characters that stand for bytes in tokenizer files."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


@cache
def _letters_and_numbers() -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Ranges of letters and of numbers in the Unicode version of the tokenizer library."""
    from tokenizers.pre_tokenizers import ByteLevel

    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    # Unicode has no letters or numbers beyond its first four planes.
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))
    letters, numbers = [], []
    for _, (low, high) in split(every):
        for known, ranges in (("a", letters), ("1", numbers)):
            if len(split(known + every[low])) == 1:
                ranges.append((ord(every[low]), ord(every[high - 1])))
    return letters, numbers


@cache
def _piece_pattern(top: int) -> re.Pattern:
    """Cuts texts into pieces; only characters up to ``top`` are told apart."""
    letters, numbers = (
        "".join(f"\\U{low:08x}-\\U{high:08x}" for low, high in ranges if low <= top) for ranges in _letters_and_numbers()
    )
    space = _WHITE_SPACE
    return re.compile(
        rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{space}{letters}{numbers}]+"
        rf"|[{space}]+(?![^{space}])|[{space}]+"
    )


_BEYOND_BASIC = re.compile("[\U00010000-\U0010ffff]")


def cut_into_pieces(text: str) -> list[str]:
    """The parts of a text that are encoded on their own."""
    # Ranges beyond the basic plane are searched one by one, so they are left out where no character needs them.
    return _piece_pattern(0x10FFFF if _BEYOND_BASIC.search(text) else 0xFFFF).findall(text)


def _token_bytes(vocabulary: dict[str, int]) -> dict[int, bytes]:
    byte_of = _byte_characters()
    return {number: bytes(byte_of[c] for c in token) for token, number in vocabulary.items()}


def shared[Table](kind: type[Table], definition: str) -> Table:
    """The tables of this worker process for a tokenizer file; tasks that follow reuse them."""
    key = hash(definition)
    if kind not in _shared or _shared[kind][0] != key:
        _shared[kind] = key, kind(definition)
    return _shared[kind][1]


class BytePairEncoder:
    """Encodes texts as a byte-level tokenizer file defines it."""

    def __init__(self, definition: str) -> None:
        import ahocorasick

        parsed = json.loads(definition)
        model, added = parsed["model"], parsed["added_tokens"]
        if parsed["normalizer"] or parsed["pre_tokenizer"]["type"] != "ByteLevel" or model.get("ignore_merges"):
            raise ValueError("not a plain byte-level tokenizer")
        if any(token["single_word"] or token["lstrip"] or token["rstrip"] for token in added):
            raise ValueError("special tokens that take in white space or need word borders aren't supported")
        byte_of = _byte_characters()
        tokens = _token_bytes(model["vocab"])
        number_of = {token: number for number, token in tokens.items()}

        self._sizes = {number: len(token) for number, token in tokens.items()}
        self._merges: dict[tuple[int, int], int] = {}  # the rank of every pair that merges
        self._made: dict[int, tuple[int, int, int]] = {}  # token: rank, left part and right part of its merge
        for rank, pair in enumerate(model["merges"]):
            left, right = (number_of[bytes(byte_of[c] for c in part)] for part in (pair if isinstance(pair, list) else pair.split(" ")))
            self._merges[left, right] = rank
            self._made.setdefault(number_of[tokens[left] + tokens[right]], (rank, left, right))

        # Tokens that no merge makes never occur in an encoding.
        self._matches = ahocorasick.Automaton()
        for number, token in tokens.items():
            if len(token) == 1 or number in self._made:
                self._matches.add_word(token.decode("latin-1"), (number, len(token) - 1))
        self._matches.make_automaton()

        self._special = {token["content"]: token["id"] for token in added}
        longest_first = sorted(map(re.escape, self._special), key=len, reverse=True)
        self._special_pattern = re.compile(f"({'|'.join(longest_first)})") if added else None

        self._compatible: dict[tuple[int, int], bool] = {}
        self._known: dict[str, bytes] = {}

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives just these two again.

        Goes back in time from the finished tokens: the one made last is
        replaced by its part at the border. Two parts at the border would have
        merged if their rank comes before the merges that used them up.
        Of equal ranks the leftmost pair merges first.
        """
        left_used, right_used = _NEVER, _NEVER
        never_made = (-1, 0, 0)
        while True:
            rank = self._merges.get((left, right), _NEVER)
            if rank < left_used and rank <= right_used and rank != _NEVER:
                return False
            left_rank, _, left_inner = self._made.get(left, never_made)
            right_rank, right_inner, _ = self._made.get(right, never_made)
            if left_rank == right_rank == -1:
                return True
            if left_rank > right_rank:
                left, left_used = left_inner, left_rank
            else:
                right, right_used = right_inner, right_rank

    def _compatible_pair(self, pair: tuple[int, int]) -> bool:
        found = self._compatible.get(pair)
        if found is None:
            if len(self._compatible) >= REMEMBERED_PAIRS:
                self._compatible.clear()
            found = self._compatible[pair] = self._stay_apart(*pair)
        return found

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece."""
        data = piece.encode().decode("latin-1")  # one character per byte
        untried: list[list[int]] = [[] for _ in data]  # tokens by their start, longest last
        for end, (token, before) in self._matches.iter(data):
            untried[end - before].append(token)
        ids: list[int] = []
        at = 0
        while at < len(data):
            here = untried[at]
            while here:
                token = here.pop()
                if not ids or self._compatible_pair((ids[-1], token)):
                    ids.append(token)
                    at += self._sizes[token]
                    break
            else:
                at -= self._sizes[ids.pop()]
        return ids

    def _encode_plain(self, text: str) -> bytes:
        pieces, known = cut_into_pieces(text), self._known
        new = {p for p in pieces if p not in known}
        if len(known) + len(new) > REMEMBERED_PIECES:
            known.clear()
            new = set(pieces)
        for piece in new:
            known[piece] = np.array(self.encode_piece(piece), "<i4").tobytes()
        return b"".join(map(known.__getitem__, pieces))

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; special tokens that stand in it keep their own ids."""
        parts = self._special_pattern.split(text) if self._special_pattern else [text]
        ids = [
            np.array([self._special[part]], "<i4").tobytes() if n % 2 else self._encode_plain(part)
            for n, part in enumerate(parts)
        ]
        return np.frombuffer(b"".join(ids), "<i4")


class BytePairDecoder:
    """Turns token ids back into texts."""

    def __init__(self, definition: str) -> None:
        parsed = json.loads(definition)
        every = _token_bytes(parsed["model"]["vocab"]) | {token["id"]: token["content"].encode() for token in parsed["added_tokens"]}
        in_order = [every.get(number, b"") for number in range(max(every) + 1)]
        self._bytes = np.frombuffer(b"".join(in_order), np.uint8)
        self._offsets = np.cumsum([0, *map(len, in_order)])

    def decode(self, ids: np.ndarray) -> str:
        """The text of a row of ids; ids without a token give nothing, bytes that aren't UTF-8 give U+FFFD."""
        ids = ids[(ids >= 0) & (ids < len(self._offsets) - 1)]
        starts, ends = self._offsets[ids], self._offsets[ids + 1]
        sizes = ends - starts
        done = np.cumsum(sizes)
        places = np.arange(done[-1] if len(done) else 0) + np.repeat(starts - done + sizes, sizes)
        return self._bytes[places].tobytes().decode("utf-8", "replace")


def _encode_batch(texts: pa.Array, definition: str) -> list[np.ndarray]:
    encoder = shared(BytePairEncoder, definition)
    return [encoder.encode(t.as_py() or "") for t in texts]


def _id_lists(ids: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, ids)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.empty(0, "<i4"), *ids])))


def encode_text(text: Column, definition: str) -> Column:
    """The token ids of a text as an array of integers; NULL and empty texts give an empty array."""

    @F.arrow_udf("array<int>")
    def of_batch(texts: pa.Array) -> pa.Array:
        return _id_lists(_encode_batch(texts, definition))

    # Spark repeats a deterministic function wherever its result is used.
    return of_batch.asNondeterministic()(text)


def decode_ids(ids: Column, definition: str) -> Column:
    """The text that an array of token ids stands for; NULL and empty arrays give an empty text."""

    @F.arrow_udf("string")
    def of_batch(rows: pa.Array) -> pa.Array:
        decoder = shared(BytePairDecoder, definition)
        none = np.empty(0, np.int32)
        return pa.array([decoder.decode(none if r.values is None else r.values.to_numpy(zero_copy_only=False)) for r in rows], pa.string())

    return of_batch(ids)


def encode_and_decode(text: Column, definition: str) -> Column:
    """The token ids of a text and the text that they decode to, as a struct ``ids, decoded``.

    Equal to :func:`decode_ids` of :func:`encode_text`, with one worker process per task instead of
    two that both come to hold the encoder's tables.
    """

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def of_batch(texts: pa.Array) -> pa.Array:
        ids = _encode_batch(texts, definition)
        decoder = shared(BytePairDecoder, definition)
        return pa.StructArray.from_arrays([_id_lists(ids), pa.array(map(decoder.decode, ids), pa.string())], ["ids", "decoded"])

    return of_batch.asNondeterministic()(text)
