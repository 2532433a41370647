"""Applying flight corrections continuously as they arrive.

Three tables, all Parquet:

* ``base``: the flights as delivered, partitioned by year and month of the
  flight date; never modified;
* ``revisions``: a change log (:mod:`contrail.streaming.changelog`). Per batch
  and flight key it stores, for each correctable column, the newest revision
  of the batch that sets it, as a struct ordered by (``revised_at``,
  ``correction_id``). The newest revision over all batches is the maximum of
  these structs, which is the same whatever order, batching or redelivery the
  revisions came in;
* ``current``: the corrected flights, partitioned like ``base``.

A batch writes its change-log partition, then rebuilds only the months it
touches: base rows of those months with the newest revisions of those months
merged in, written with dynamic partition overwrite. Only flights that may
have a revision are shuffled; the others go from file to file. ``base`` is only read
and every write replaces whole partitions, so re-running a batch after a
restart gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators.corrections import apply_corrections, split_by_named_keys
from contrail.sources.schemas import CORRECTABLE_COLUMNS, CORRECTIONS_SCHEMA, FLIGHT_COLUMNS, FLIGHT_KEY, FLIGHTS_SCHEMA
from contrail.sources.tables import read_if_present, read_written
from contrail.sources.writers import rewrite_partitioned, stored, write_partitioned
from contrail.streaming.changelog import Changelog
from contrail.streaming.sources import landing_stream, run_until_caught_up

# Partition columns; named apart from the table's own ``Month`` column, since
# Spark resolves column names without regard to case.
MONTH = ["flight_year", "flight_month"]
STORED = T.StructType([*FLIGHTS_SCHEMA.fields, *[T.StructField(c, T.IntegerType()) for c in MONTH]])


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("flight_year", F.year("FlightDate")).withColumn("flight_month", F.month("FlightDate"))


def write_base(flights: DataFrame, base: str) -> None:
    """Stores the delivered flights partitioned by year and month."""
    write_partitioned(with_month(flights), base, MONTH)


def _newest(c: str):
    return F.max(F.when(F.col(c).isNotNull(), F.struct("revised_at", "correction_id", F.col(c).alias("v")))).alias(c)


def start_current(spark: SparkSession, base: str, state_dir: str) -> None:
    """Copies ``base`` to ``current`` unless a copy was completed before.

    A marker is written after the copy. Without it the copy may lack months,
    and since no batch runs before it, the copy is made again.
    """
    marker = f"{state_dir}/copy_complete"
    if read_if_present(spark, marker) is None:
        rewrite_partitioned(read_written(spark, base, STORED), f"{state_dir}/current", MONTH)
        spark.range(1).write.mode("overwrite").parquet(marker)


def _revisions(spark: SparkSession, path: str, snapshot_every: int) -> Changelog:
    return Changelog(spark, path, FLIGHT_KEY, lambda: [F.max(c).alias(c) for c in CORRECTABLE_COLUMNS], snapshot_every)


def upsert_batch(
    batch: DataFrame, epoch: int, base: str, revisions: str, current: str, snapshot_every: int = 20
) -> None:
    """Folds one micro-batch of correction rows into ``revisions`` and ``current``."""
    spark = batch.sparkSession
    log = _revisions(spark, revisions, snapshot_every)
    added = log.write(batch.groupBy(*FLIGHT_KEY).agg(*[_newest(c) for c in CORRECTABLE_COLUMNS]), epoch)
    # The months touched by one batch: a short list, bounded by the calendar.
    months = [(r["flight_year"], r["flight_month"]) for r in with_month(added).select(*MONTH).distinct().collect()]
    if months:
        month_filter = F.lit(False)
        for year, month in months:
            month_filter = month_filter | ((F.col("flight_year") == year) & (F.col("flight_month") == month))
        merged = log.state_before(epoch + 1)
        newest = with_month(merged).filter(month_filter).select(
            *FLIGHT_KEY, *[F.col(c)["v"].alias(c) for c in CORRECTABLE_COLUMNS]
        )
        newest = stored(newest, "newest_revisions")
        rows = read_written(spark, base, STORED).filter(month_filter).select(*FLIGHT_COLUMNS, *MONTH)
        revised, others = split_by_named_keys(rows, newest)
        fixed = apply_corrections(revised, newest).hint("rebalance", *[F.col(c) for c in MONTH])
        rewrite_partitioned(others.unionByName(fixed), current, MONTH)
    log.maybe_snapshot(epoch)


def maintain_corrected_flights(
    spark: SparkSession,
    base: str,
    landing: str,
    state_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
    snapshot_every: int = 20,
):
    """Starts the upsert query; ``current`` starts as a copy of ``base``."""
    revisions = f"{state_dir}/revisions"
    current = f"{state_dir}/current"
    start_current(spark, base, state_dir)
    stream = landing_stream(spark, landing, CORRECTIONS_SCHEMA, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda df, epoch: upsert_batch(df, epoch, base, revisions, current, snapshot_every)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        run_until_caught_up(query)
    return query


def read_corrected_flights(spark: SparkSession, state_dir: str) -> DataFrame:
    """The corrected flights table with its 18 columns."""
    return read_written(spark, f"{state_dir}/current", STORED).select(*FLIGHT_COLUMNS)
