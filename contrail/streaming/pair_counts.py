"""Airline pair co-occurrence kept up to date while log files keep arriving.

State lives in two change logs under ``state_dir`` (see
:mod:`contrail.streaming.changelog`), partitioned by micro-batch id:

* ``group_counts``: per batch, the lines added per (date, origin, airline);
  the current count of a group's airline is the sum over all batches;
* ``pair_deltas``: per batch, how much each pair's total changed.

A batch reads the group counts of the groups it touches from earlier
batches (the latest snapshot plus later deltas), recomputes those groups'
pair weights before and after adding its own lines, and writes the
difference. Every write replaces its own ``epoch`` partition, and reads only
see earlier epochs, so a batch that is re-run after a failure or restart
overwrites its partial output instead of adding to it. The pair table is
the sum of all deltas; it does not depend on how the lines were split into
batches or in what order files arrived, and a late line simply adds to its
group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.cooccurrence import count_group_items, sum_pair_weights, weighted_group_pairs
from contrail.operators.log_lines import count_flight_lines
from contrail.streaming.changelog import Changelog
from contrail.streaming.sources import line_stream, run_until_caught_up

GROUP = ["flight_date", "origin"]


def _pair_totals(counts: DataFrame) -> DataFrame:
    return sum_pair_weights(weighted_group_pairs(counts, GROUP, "airline"))


def _logs(spark: SparkSession, state_dir: str, snapshot_every: int) -> tuple[Changelog, Changelog]:
    counts = Changelog(
        spark, f"{state_dir}/group_counts", [*GROUP, "airline"], lambda: [F.sum("n").alias("n")], snapshot_every
    )
    pairs = Changelog(
        spark, f"{state_dir}/pair_deltas", ["airline_a", "airline_b"], lambda: [F.sum("delta").alias("delta")], snapshot_every
    )
    return counts, pairs


def update_pair_state(batch: DataFrame, epoch: int, state_dir: str, snapshot_every: int = 20) -> None:
    """Folds one micro-batch of parsed log rows into the pair state."""
    add_group_counts(count_group_items(batch, GROUP, "airline"), epoch, state_dir, snapshot_every)


def add_group_counts(batch: DataFrame, epoch: int, state_dir: str, snapshot_every: int = 20) -> None:
    """Folds one micro-batch, given as its lines ``n`` per date, origin and airline, into the pair state."""
    spark = batch.sparkSession
    counts, pairs = _logs(spark, state_dir, snapshot_every)
    added = counts.write(batch, epoch)
    touched = added.select(*GROUP).distinct()
    before = counts.state_before(epoch)
    old = added.limit(0) if before is None else before.join(touched, GROUP, "left_semi")
    new = old.unionByName(added).groupBy(*GROUP, "airline").agg(F.sum("n").alias("n"))
    delta = (
        _pair_totals(new)
        .unionByName(_pair_totals(old).withColumn("pair_count", -F.col("pair_count")))
        .groupBy("airline_a", "airline_b")
        .agg(F.sum("pair_count").alias("delta"))
        .filter(F.col("delta") != 0)
    )
    pairs.write(delta, epoch)
    counts.maybe_snapshot(epoch)
    pairs.maybe_snapshot(epoch)


def maintain_pair_counts(
    spark: SparkSession,
    landing: str,
    state_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
    snapshot_every: int = 20,
    text_files: bool = False,
):
    """Starts the query that keeps the pair state up to date as log files arrive.

    ``text_files`` says that ``landing`` holds the log files as delivered.
    """
    lines = line_stream(spark, landing, max_files_per_trigger, text_files)
    writer = lines.writeStream.foreachBatch(
        lambda df, epoch: add_group_counts(count_flight_lines(df), epoch, state_dir, snapshot_every)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        run_until_caught_up(query)
    return query


def read_pair_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current pair table ``airline_a, airline_b, pair_count``; empty before the first batch."""
    _, pairs = _logs(spark, state_dir, 0)
    totals = pairs.state()
    if totals is None:
        return spark.createDataFrame([], "airline_a string, airline_b string, pair_count bigint")
    return totals.select("airline_a", "airline_b", F.col("delta").cast("bigint").alias("pair_count")).filter(
        F.col("pair_count") > 0
    )
