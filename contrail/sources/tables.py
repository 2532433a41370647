"""Readers for the stored flight tables (Parquet, one file or folder per table).

Where a folder has no Parquet table of log lines, CSV lines or flights, the delivered files are read
instead: text logs from ``flight_log/`` and CSV files from ``flights_csv/``.

Every reader is lazy: it returns a DataFrame whose scan only reads the columns
and row groups the later query needs (column pruning and predicate pushdown).
The known tables are read with their declared schema, so opening a table
does not read file footers on the driver to infer one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from contrail.sources.files import scan_csv, scan_delivered_lines
from contrail.sources.schemas import (
    AIRLINES_SCHEMA,
    AIRPORTS_SCHEMA,
    CORRECTIONS_SCHEMA,
    FLIGHTS_SCHEMA,
    LINE_SCHEMA,
)

# Folders of delivered files, beside the tables.
LOG_FILES = "flight_log"
CSV_FILES = "flights_csv"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads the Parquet table ``name`` stored in ``folder`` (with ``schema`` when given)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_or(
    spark: SparkSession, folder: str, name: str, schema: T.StructType, delivered: Callable[[], DataFrame]
) -> DataFrame:
    """The stored table, or what ``delivered`` reads if the folder has no such table."""
    try:
        return read_table(spark, folder, name, schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return delivered()


def read_flights(spark: SparkSession, folder: str) -> DataFrame:
    """The typed flights table, or the readable rows of the delivered CSV files."""

    def from_csv() -> DataFrame:
        return scan_csv(spark, f"{folder.rstrip('/')}/{CSV_FILES}", FLIGHTS_SCHEMA).filter("rejected IS NULL").drop("rejected")

    return read_or(spark, folder, "flights", FLIGHTS_SCHEMA, from_csv)


def read_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A table that a job writes; empty as long as nothing was written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at a path, or None when the path has no data yet.

    Any other failure to read is raised: state that exists but can't be read
    must not be taken for a fresh start.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # A folder whose first write was interrupted holds no data file to take a schema from.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_flight_log(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered log lines: ``line_id``, ``source_file``, ``line``."""
    files = f"{folder.rstrip('/')}/{LOG_FILES}"
    return read_or(spark, folder, "flight_log", LINE_SCHEMA, lambda: scan_delivered_lines(spark, files).drop("header"))


def read_flight_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered monthly CSV lines: ``line_id``, ``source_file``, ``line``."""
    files = f"{folder.rstrip('/')}/{CSV_FILES}"
    return read_or(spark, folder, "flight_csv_lines", LINE_SCHEMA, lambda: scan_delivered_lines(spark, files))


def read_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flight_corrections", CORRECTIONS_SCHEMA)


def read_airlines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "airlines", AIRLINES_SCHEMA)


def read_airports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "airports", AIRPORTS_SCHEMA)
