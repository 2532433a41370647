"""Daily airline pair co-occurrence from the log stream, finalised per day.

A line is ignored when the file that delivers it is dated more than
``max_days_late`` days after its flight date. Each batch adds its on-time lines
to the counts per (day, origin, airline) in a change log
(:mod:`contrail.streaming.changelog`) and notes the newest file date. A day is
final once a file dated more than ``max_days_late`` days after it has arrived:
only file dates decide, so a flight date far in the future closes nothing, and
a delivery may be spread over any number of files and batches. Should an older
file still come in, its lines are counted too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.values import date_in_name
from contrail.operators.cooccurrence import sum_pair_weights, weighted_group_pairs
from contrail.operators.log_lines import count_on_time_lines
from contrail.streaming.changelog import Changelog
from contrail.streaming.sources import line_stream, run_until_caught_up

GROUP = ["flight_date", "origin"]


def _logs(spark: SparkSession, state_dir: str, snapshot_every: int) -> tuple[Changelog, Changelog]:
    counts = Changelog(
        spark, f"{state_dir}/on_time_counts", [*GROUP, "airline"], lambda: [F.sum("n").alias("n")], snapshot_every
    )
    newest = Changelog(
        spark, f"{state_dir}/newest_file", ["log"], lambda: [F.max("file_date").alias("file_date")], snapshot_every
    )
    return counts, newest


def add_on_time_lines(
    lines: DataFrame, epoch: int, state_dir: str, max_days_late: int = 7, snapshot_every: int = 20
) -> None:
    """Folds one micro-batch of delivered lines into the state."""
    counts, newest = _logs(lines.sparkSession, state_dir, snapshot_every)
    on_time = count_on_time_lines(lines, max_days_late)
    counts.write(on_time.withColumnRenamed("flight_day", "flight_date"), epoch)
    files = lines.select("source_file").distinct()
    dated = files.select(F.lit("log").alias("log"), date_in_name("source_file").alias("file_date"))
    newest.write(dated.groupBy("log").agg(F.max("file_date").alias("file_date")), epoch)
    counts.maybe_snapshot(epoch)
    newest.maybe_snapshot(epoch)


def maintain_daily_pairs(
    spark: SparkSession,
    landing: str,
    state_dir: str,
    checkpoint: str,
    max_days_late: int = 7,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
    snapshot_every: int = 20,
):
    """Starts the daily pair query over the log landing folder."""
    writer = (
        line_stream(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(
            lambda df, epoch: add_on_time_lines(df, epoch, state_dir, max_days_late, snapshot_every)
        )
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        run_until_caught_up(query)
    return query


def read_daily_pairs(spark: SparkSession, state_dir: str, max_days_late: int = 7) -> DataFrame:
    """Pairs of the final days: ``flight_date, airline_a, airline_b, pair_count``; empty before the first batch."""
    counts, newest = (log.state() for log in _logs(spark, state_dir, 0))
    if counts is None or newest is None:
        return spark.createDataFrame([], "flight_date date, airline_a string, airline_b string, pair_count bigint")
    # One row: the newest file date.
    final = counts.join(F.broadcast(newest)).filter(F.datediff("file_date", "flight_date") > max_days_late)
    pairs = weighted_group_pairs(final.drop("log", "file_date"), GROUP, "airline")
    return sum_pair_weights(pairs, by=["flight_date"])
