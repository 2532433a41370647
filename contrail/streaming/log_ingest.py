"""Continuous ingest of the flight log: clean each line as its file arrives.

Cleaning is per line (no state), and the Parquet file sink commits each
micro-batch exactly once through its metadata log, so after any number of
stops and restarts the output holds every cleaned line once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators.log_lines import clean_flight_log
from contrail.sources.tables import read_if_present
from contrail.streaming.sources import line_stream, run_until_caught_up


def cleaned_log_stream(lines: DataFrame) -> DataFrame:
    """The cleaned rows of a stream of log lines."""
    return clean_flight_log(lines)


def ingest_log_files(
    spark: SparkSession,
    landing: str,
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
    text_files: bool = False,
):
    """Starts the ingest; with ``available_now`` it reads what has arrived and stops.

    ``text_files`` says that ``landing`` holds the log files as delivered.

    Returns the streaming query (already finished when ``available_now``).
    """
    cleaned = cleaned_log_stream(line_stream(spark, landing, max_files_per_trigger, text_files))
    writer = cleaned.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start(out_path)
    if available_now:
        run_until_caught_up(query)
    return query


def read_ingested_log(spark: SparkSession, out_path: str) -> DataFrame:
    """The cleaned log table written by the ingest (committed batches only)."""
    found = read_if_present(spark, out_path)
    if found is None:
        return spark.createDataFrame([], "line_id bigint, flight_date string, airline string, origin string")
    return found.select("line_id", "flight_date", "airline", "origin")
