"""Revisions of single flights sent after the fact, and their merge into the flights table.

A revision names a flight by its key and sets new values for some columns
(NULL means "no change"). The net correction of a key takes, per column, the
value of the newest revision that sets it, newest by ``revised_at`` with ties
going to the greater ``correction_id``. Redelivered copies of a revision
(same ``correction_id``) change nothing, so no de-duplication pass is needed
before the per-key aggregate: ``max_by`` picks the same value from a copy, and
revisions are counted distinct.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.sources.schemas import CORRECTABLE_COLUMNS, FLIGHT_KEY
from contrail.sources.writers import stored


def latest_corrections(
    corrections: DataFrame,
    key: Sequence[str] = FLIGHT_KEY,
    columns: Sequence[str] = CORRECTABLE_COLUMNS,
) -> DataFrame:
    """One row per key: the newest non-NULL value of each column, ``revisions``, ``last_revised_at``.

    A single grouped aggregate; ``max_by`` is partial-aggregated map-side, so a
    key revised very many times costs one row per map task in the shuffle.
    """
    newest = F.struct("revised_at", "correction_id")
    aggs = [
        F.max_by(c, F.when(F.col(c).isNotNull(), newest)).alias(c) for c in columns
    ]
    aggs += [
        F.count_distinct("correction_id").alias("revisions"),
        F.max("revised_at").alias("last_revised_at"),
    ]
    return corrections.groupBy(*key).agg(*aggs)


def apply_corrections(
    flights: DataFrame,
    latest: DataFrame,
    key: Sequence[str] = FLIGHT_KEY,
    columns: Sequence[str] = CORRECTABLE_COLUMNS,
) -> DataFrame:
    """Every flight row, with the corrected columns replaced where a correction sets them.

    A left join on the exact key (a NULL key never matches): rows without a
    correction and corrections without a flight pass through unchanged or
    vanish. Applying the same corrections twice gives the same table.

    The corrections are stored first, so Spark knows their size in bytes and
    applies its own broadcast threshold. They have one row per key, so in a
    shuffled join a hot flight key only lengthens the flights' side, which
    adaptive skew handling splits.
    """
    fix = stored(latest.select(*key, *[F.col(c).alias(f"_new_{c}") for c in columns]), "net_corrections")
    joined = flights.join(fix, list(key), "left")
    out = []
    for name in flights.columns:
        if name in columns:
            out.append(F.coalesce(F.col(f"_new_{name}"), F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return joined.select(*out)


# Keys are marked in a bitmap of this many bits, in words of 64: small enough to broadcast for any number of keys.
KEY_BITS = 2**26


def split_by_named_keys(
    rows: DataFrame, named: DataFrame, key: Sequence[str] = FLIGHT_KEY
) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose key may be in ``named``, and the others, whose key certainly is not.

    No row is shuffled. The keys of ``named`` are marked in a bitmap by their hash, so a few rows of the first part
    only share a hash with one; a join on the key tells them apart.
    """
    place = F.pmod(F.xxhash64(*key), F.lit(KEY_BITS))
    word, bit = F.shiftright(place, 6).alias("_word"), F.pmod(place, F.lit(64)).cast("int").alias("_bit")
    marks = named.select(word, bit).groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_marks"))
    marks = stored(marks, "named_key_marks")
    marked = rows.select("*", word, bit).join(F.broadcast(marks), "_word", "left")
    may_be = F.coalesce(F.getbit("_marks", "_bit") == 1, F.lit(False))
    return marked.filter(may_be).select(*rows.columns), marked.filter(~may_be).select(*rows.columns)


def orphan_corrections(
    corrections: DataFrame, flights: DataFrame, key: Sequence[str] = FLIGHT_KEY
) -> DataFrame:
    """Distinct revisions whose key matches no flight.

    The flights are first reduced to the keys that some revision names: a
    semi join against the revision keys, broadcast when they are small, so
    the flights table is filtered where it lies and only matching keys
    travel. The revisions are then anti-joined with those few keys.
    """
    revisions = corrections.select("correction_id", *key, "revised_at").dropDuplicates(["correction_id"])
    return revisions.join(flight_keys_named(flights, corrections, key), list(key), "left_anti").select(
        "correction_id", *key, "revised_at"
    )


def flight_keys_named(flights: DataFrame, corrections: DataFrame, key: Sequence[str] = FLIGHT_KEY) -> DataFrame:
    """The distinct flight keys that also appear in ``corrections``."""
    named = stored(corrections.select(*key).distinct(), "revised_keys")
    return flights.select(*key).join(named, list(key), "left_semi").distinct()


MICROS_PER_DAY = 86_400 * 1_000_000


def late_corrections(corrections: DataFrame, days: int = 30) -> DataFrame:
    """Distinct revisions sent more than ``days`` after midnight UTC of their flight date.

    ``days_late`` is the whole days elapsed from that midnight, rounded down.
    Computed on epoch microseconds, so the session time zone plays no part.
    """
    distinct = corrections.select("correction_id", "FlightDate", "revised_at").dropDuplicates(
        ["correction_id"]
    )
    elapsed = F.unix_micros("revised_at") - F.unix_date("FlightDate").cast("long") * MICROS_PER_DAY
    return distinct.filter(elapsed > days * MICROS_PER_DAY).select(
        "correction_id",
        "FlightDate",
        "revised_at",
        F.floor(elapsed / MICROS_PER_DAY).cast("int").alias("days_late"),
    )
