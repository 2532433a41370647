"""Streaming sources: landing folders that delivered files keep arriving in.

A landing folder holds delivered text files, or Parquet files of line records
(``line_id``, ``source_file``, ``line``) or of table rows.
The file source remembers in its checkpoint which files it has read, so a
restarted query never reads a file twice and never skips one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.sources.schemas import LINE_SCHEMA


def landing_stream(
    spark: SparkSession, landing: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream over the Parquet files arriving in ``landing`` (oldest first)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def line_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None, text_files: bool = False
) -> DataFrame:
    """A stream of delivered log or CSV lines.

    With ``text_files`` the landing folder holds the files as delivered. Their lines have no
    number yet, so ``line_id`` is NULL.
    """
    if not text_files:
        return landing_stream(spark, landing, LINE_SCHEMA, max_files_per_trigger)
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(landing).select(
        F.lit(None).cast("long").alias("line_id"), F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line")
    )


def run_until_caught_up(query) -> None:
    """Waits for an available-now query to finish and re-raises its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
