"""Every version of a row with the time it was valid, from the revisions of its columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.sources.schemas import CORRECTABLE_COLUMNS, FLIGHT_KEY
from contrail.sources.writers import stored


def revision_timeline(corrections: DataFrame, key: Sequence[str] = FLIGHT_KEY, columns: Sequence[str] = CORRECTABLE_COLUMNS) -> DataFrame:
    """Per key and instant with a revision: the value of each column from then on (NULL: none set yet).

    ``is_first`` marks the first instant of a key. Of revisions at one instant the greatest
    ``correction_id`` counts; redelivered ones change nothing.
    """
    # One row per key and instant, so copies and ties are settled before anything is ordered.
    newest = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("correction_id"))).alias(c) for c in columns]
    instants = corrections.groupBy(*key, "revised_at").agg(*newest)
    order = Window.partitionBy(*key).orderBy("revised_at")
    known = [F.last(c, ignorenulls=True).over(order).alias(c) for c in columns]
    return instants.select(*key, "revised_at", *known, (F.row_number().over(order) == 1).alias("is_first"))


def row_history(
    rows: DataFrame, corrections: DataFrame, key: Sequence[str] = FLIGHT_KEY, columns: Sequence[str] = CORRECTABLE_COLUMNS
) -> DataFrame:
    """``rows`` with ``valid_from`` and ``valid_to``: one row per unbroken period without a change of value.

    The original version has no ``valid_from`` and the current one no ``valid_to``. Only rows that
    have revisions are shuffled to put their versions in order. A short hash of the key, small enough
    to broadcast long after the keys are not, finds them; the few others with such a hash are told apart by key.
    """
    timeline = stored(revision_timeline(corrections, key, columns), "revision_timeline")
    hashes = stored(timeline.select(F.hash(*key).alias("_hash")).distinct(), "revised_key_hashes")
    hashed = rows.withColumn("_hash", F.hash(*key))
    candidates = stored(hashed.join(hashes, "_hash", "left_semi").select(*rows.columns), "revised_rows")
    others = hashed.join(hashes, "_hash", "left_anti").select(*rows.columns)
    revised = [F.col(f"revised.{c}") for c in columns]
    changes = timeline.select(*key, F.struct("revised_at", "is_first", *columns).alias("revised"))
    never = F.lit(None).cast("timestamp")
    unrevised = others.unionByName(candidates.join(timeline.select(*key).distinct(), list(key), "left_anti"))
    unrevised = unrevised.select("*", never.alias("valid_from"), never.alias("valid_to"))

    def version(start: Column, values: list[Column]) -> Column:
        return F.struct(start.alias("valid_from"), *[v.alias(c) for v, c in zip(values, columns, strict=True)])

    original = version(never, [F.col(c) for c in columns])
    later = version(F.col("revised.revised_at"), [F.coalesce(r, F.col(c)) for r, c in zip(revised, columns, strict=True)])
    versions = F.when(F.col("revised.is_first"), F.array(original, later)).otherwise(F.array(later))
    numbered = candidates.withColumn("_row", F.monotonically_increasing_id()).join(changes, list(key))
    fixed = [c for c in rows.columns if c not in columns]
    found = numbered.select("_row", *fixed, F.inline(versions))
    in_time = Window.partitionBy("_row").orderBy(F.col("valid_from").asc_nulls_first())
    values = F.struct(*columns)
    found = found.withColumn("_before", F.lag(values).over(in_time)).filter(F.col("_before").isNull() | ~values.eqNullSafe(F.col("_before")))
    found = found.withColumn("valid_to", F.lead("valid_from").over(in_time))
    return found.select(*unrevised.columns).unionByName(unrevised)


def as_of(history: DataFrame, instant: Column) -> DataFrame:
    """The rows as they stood at an instant."""
    began = F.col("valid_from").isNull() | (F.col("valid_from") <= instant)
    goes_on = F.col("valid_to").isNull() | (F.col("valid_to") > instant)
    return history.filter(began & goes_on).drop("valid_from", "valid_to")
