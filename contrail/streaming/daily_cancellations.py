"""Running flight and cancellation counts per date and airline over a stream of flight rows.

Late rows must still count, so there is no watermark: Spark's state store
keeps one row per (date, airline), a table bounded by the calendar and the
carriers, not by the number of flights. In update mode each batch emits the
keys it changed with their new totals, which go to a change log with snapshots
(see :mod:`contrail.streaming.changelog`). Totals never fall, so the current
ones are the largest. A reader needs the latest snapshot and the few batches
after it, however long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sources.schemas import FLIGHTS_SCHEMA
from contrail.streaming.changelog import Changelog
from contrail.streaming.sources import landing_stream, run_until_caught_up


def daily_counts(flights: DataFrame) -> DataFrame:
    """Streaming totals per (flight_date, airline); rows with a NULL date are left out."""
    return (
        flights.filter(F.col("FlightDate").isNotNull())
        .groupBy(F.col("FlightDate").alias("flight_date"), F.col("Airline").alias("airline"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(F.coalesce("Cancelled", F.lit(False))).alias("cancelled_flights"),
        )
    )


def _totals_log(spark: SparkSession, path: str, snapshot_every: int = 20) -> Changelog:
    totals = ["flights", "cancelled_flights"]
    return Changelog(spark, path, ["flight_date", "airline"], lambda: [F.max(c).alias(c) for c in totals], snapshot_every)


def maintain_daily_cancellations(
    spark: SparkSession,
    landing: str,
    changelog: str,
    checkpoint: str,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
    snapshot_every: int = 20,
):
    """Starts the counting query over a landing folder of flight rows."""
    log = _totals_log(spark, changelog, snapshot_every)

    def keep(batch: DataFrame, epoch: int) -> None:
        log.write(batch, epoch)
        log.maybe_snapshot(epoch)

    counts = daily_counts(landing_stream(spark, landing, FLIGHTS_SCHEMA, max_files_per_trigger))
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(keep)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        run_until_caught_up(query)
    return query


def read_daily_cancellations(spark: SparkSession, changelog: str) -> DataFrame:
    """The current totals per date and airline; empty before the first batch."""
    totals = _totals_log(spark, changelog).state()
    if totals is None:
        schema = "flight_date date, airline string, flights bigint, cancelled_flights bigint"
        return spark.createDataFrame([], schema)
    return totals
