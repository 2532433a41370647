"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has bit ``i`` set when more than half of the document's shingle
hashes have it. Two fingerprints are linked when they differ in at most
``max_bits`` bits, and linked documents form components.

Finding the links (Norouzi et al., "Fast Exact Search in Hamming Space with
Multi-Index Hashing", 2014): the fingerprint is cut into ``max_bits``
segments. If two fingerprints are within the distance, then either they
agree in one of the later segments, or they differ in at most one bit of the
first. So each distinct fingerprint is stored once under the value of each
segment and looks up a small Hamming ball per segment: the value itself and,
for the first segment, the values with one more bit set (the partner with the
bit unset finds the pair, so clearing bits is not needed). Complete distances
are verified in the join.

Groups of near copies can put very many fingerprints under one segment
value. Such crowded values are left out of the join, and every fingerprint
that looks them up is matched on whole-fingerprint balls of radius one
instead: fingerprints that meet at a key are all within two bits of each
other, so linking each to the smallest is complete and linear.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.components import connected_components
from contrail.sources.writers import stored

BITS = 64
SEED = 42
CROWDED = 64  # distinct fingerprints under one segment value before balls take over
_CHUNK = 1 << 20  # shingle hashes held at once
_LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, length: int) -> np.ndarray:
    """XXH64 of every run of ``length`` words, joined by spaces, in lower case (A-Z only).

    Fewer words give one hash of all of them; no words give none.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if len(words) < length:
        runs, count = ([b" ".join(words)], 1) if words else ([], 0)
    else:
        runs = map(b" ".join, zip(*(words[i:] for i in range(length)), strict=False))
        count = len(words) - length + 1
    return np.fromiter(map(xxh64_intdigest, runs, repeat(SEED)), np.uint64, count)


def majority_bits(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One fingerprint per run of ``lengths`` hashes; bits set in over half of them.

    Eight counters share one 64-bit word, so at most 255 hashes are added
    before the counters are widened. A length of zero gives zero.
    """
    result = np.zeros(len(lengths), np.uint64)
    full = np.flatnonzero(lengths)
    if not len(full):
        return result
    sizes = lengths[full]
    blocks = -(-sizes // 255)
    first_block = np.cumsum(blocks) - blocks
    within = np.arange(blocks.sum()) - np.repeat(first_block, blocks)
    starts = np.repeat(np.cumsum(sizes) - sizes, blocks) + within * 255
    for shift in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & _LANES, starts)
        counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8), first_block, axis=0, dtype=np.int64)
        major = counts * 2 > sizes[:, None]
        for lane in range(8):
            result[full] |= major[:, lane].astype(np.uint64) << np.uint64(lane * 8 + shift)
    return result


def simhash(texts: pa.Array, length: int) -> pa.Array:
    """Fingerprints of a batch of texts as signed 64-bit integers; NULL counts as empty."""
    done, hashes, sizes, held = [], [], [], 0

    def flush() -> None:
        nonlocal held
        if sizes:
            done.append(majority_bits(np.concatenate(hashes), np.array(sizes)))
        hashes.clear()
        sizes.clear()
        held = 0

    for text in texts.cast(pa.binary()):
        hashes.append(shingle_hashes(text.as_py() or b"", length))
        sizes.append(len(hashes[-1]))
        held += sizes[-1]
        if held > _CHUNK:
            flush()
    flush()
    return pa.array(np.concatenate([np.empty(0, np.uint64), *done]).view(np.int64))


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash fingerprint of a text as a long."""

    @F.arrow_udf("long")
    def of_batch(texts: pa.Array) -> pa.Array:
        return simhash(texts, shingle_words)

    return of_batch(text)


def hamming_links(codes: DataFrame, max_bits: int = 2, crowded: int = CROWDED) -> DataFrame:
    """Links ``a, b`` that connect all nodes whose codes differ in 1 to ``max_bits`` bits.

    ``codes`` has one row per distinct ``code`` (long) with a ``node`` id.
    Every returned link is within the distance, and each pair within the
    distance is connected, if not always directly.
    """
    segments = max(1, max_bits)
    width = BITS // segments
    index = codes.select("node", "code", F.explode(_segment_keys(width, segments, ball=False)).alias("k"))
    index = index.select("node", "code", "k.*")
    probes = codes.select("node", "code", F.explode(_segment_keys(width, segments, ball=max_bits > 0)).alias("k"))
    probes = probes.select("node", "code", "k.*")
    dense = None
    if max_bits == 2:
        full = index.groupBy("segment", "value").count().filter(F.col("count") > crowded)
        full = stored(full.select("segment", "value"), "crowded_segments")
        index = index.join(full, ["segment", "value"], "left_anti")
        dense = probes.join(full, ["segment", "value"]).select("node", "code").distinct()
    p, i = probes.alias("p"), index.alias("i")
    distance = F.bit_count(F.col("p.code").bitwiseXOR(F.col("i.code")))
    links = p.join(
        i,
        (F.col("p.segment") == F.col("i.segment"))
        & (F.col("p.value") == F.col("i.value"))
        & distance.between(1, max_bits)
        & (F.col("p.flipped") | (F.col("p.code") < F.col("i.code"))),
    ).select(F.col("p.node").alias("a"), F.col("i.node").alias("b"))
    return links if dense is None else links.unionByName(_ball_links(dense))


def _segment_keys(width: int, segments: int, ball: bool) -> Column:
    """Per segment its value and, with ``ball``, the first segment's values with one more bit set."""
    keys = []
    for s in range(segments):
        size = width if s < segments - 1 else BITS - width * (segments - 1)
        mask = (1 << size) - 1
        value = F.shiftrightunsigned("code", s * width).bitwiseAND(F.lit(mask if size < BITS else -1))
        keys.append(F.array(_key(s, value, False)))
        if ball and s == 0:
            flips = F.transform(
                F.filter(F.sequence(F.lit(0), F.lit(size - 1)), lambda b: F.call_function("getbit", value, b) == 0),
                lambda b: _key(0, value.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), b)), True),
            )
            keys.append(flips)
    return F.concat(*keys)


def _key(segment: int, value: Column, flipped: bool) -> Column:
    return F.struct(
        F.lit(segment).alias("segment"), value.cast("long").alias("value"), F.lit(flipped).alias("flipped")
    )


def _ball_links(codes: DataFrame) -> DataFrame:
    """Links each code to the smallest node among the codes that share a key one bit away."""
    flips = F.transform(
        F.sequence(F.lit(0), F.lit(BITS - 1)),
        lambda b: F.col("code").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), b)),
    )
    balls = codes.select("node", F.explode(F.concat(F.array("code"), flips)).alias("key"))
    # At most 65 codes lie within one bit of a key.
    groups = balls.groupBy("key").agg(F.collect_list("node").alias("nodes")).filter(F.size("nodes") > 1)
    return groups.select(F.array_min("nodes").alias("a"), F.explode("nodes").alias("b")).filter("a <> b").distinct()


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 2,
) -> DataFrame:
    """``id_col, code, component`` for every row of ``docs``.

    ``component`` is the smallest id reachable over links, the row's own
    included. Texts that are NULL, empty or blank have code zero and link
    like any other. Repeated rows stay repeated; an empty table gives an empty
    result; other columns are ignored.
    """
    coded = stored(
        docs.select(F.col(id_col).alias("node"), fingerprint(F.col(text_col), shingle_words).alias("code")),
        "fingerprints",
    )
    codes = stored(coded.groupBy("code").agg(F.min("node").alias("node")), "distinct_fingerprints")
    components = connected_components(hamming_links(codes, max_bits))
    labels = codes.join(components, "node", "left").select("code", F.coalesce("component", "node").alias("component"))
    return coded.join(labels, "code").select(F.col("node").alias(id_col), "code", "component")
