"""A stored flights table that follows delivered CSV files and corrections, run after run.

The store is a folder that the caller names. It holds the flight rows as they
arrived, by source file, the rejected lines, the names of the loaded files, and
every correction received. Corrections are merged when the table is read, so
a run costs as much as what arrived since the last one, a correction also
reaches flights that arrive after it, and the order of arrival doesn't matter.

A run that stops half way can be repeated: a file's rows are replaced, never
added twice, and a correction that is stored twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.corrections import apply_corrections, latest_corrections
from contrail.plans.csv_ingest import INGEST_FLIGHT_CSV_SQL, incremental_paths, ingest_new_csv_files, read_ingested
from contrail.plans.revisions import APPLY_FLIGHT_CORRECTIONS_SQL
from contrail.session import checkpoint_root
from contrail.sources.schemas import FLIGHT_COLUMNS
from contrail.sources.tables import read_if_present
from contrail.sources.writers import write_partitioned

FIRST_ROWS = "first rows"  # stands for a source file in the store


def start_flights_store(store: str, flights: DataFrame) -> None:
    """Loads the rows a new store starts with; does nothing once they are loaded."""
    table, _, manifest = incremental_paths(store)
    loaded = read_if_present(flights.sparkSession, manifest)
    if loaded is not None and not loaded.filter(F.col("source_file") == FIRST_ROWS).isEmpty():
        return
    rows = flights.select(F.lit(None).cast("long").alias("line_id"), *FLIGHT_COLUMNS, F.lit(FIRST_ROWS).alias("source_file"))
    write_partitioned(rows, table, ["source_file"])
    rows.sparkSession.createDataFrame([(FIRST_ROWS,)], "source_file string").write.mode("append").parquet(manifest)


def add_corrections(store: str, corrections: DataFrame) -> None:
    """Keeps the corrections that the store doesn't have yet, whether their flight arrived or not."""
    path = f"{store}/corrections"
    known = read_if_present(corrections.sparkSession, path)
    if known is not None:
        corrections = corrections.join(known.select("correction_id"), "correction_id", "left_anti")
    corrections.write.mode("append").parquet(path)


def refresh_flights_store(store: str, csv_lines: DataFrame, corrections: DataFrame, max_files: int | None = None) -> int:
    """One run: loads new CSV files, at most ``max_files``, and new corrections; returns the number of files."""
    checkpoint_root(csv_lines.sparkSession)
    add_corrections(store, corrections)
    return ingest_new_csv_files(csv_lines, *incremental_paths(store), max_files=max_files)


def read_flights_store(spark: SparkSession, store: str) -> DataFrame:
    """The flights table with all corrections received so far."""
    flights = read_ingested(spark, incremental_paths(store)[0]).select(*FLIGHT_COLUMNS)
    corrections = read_if_present(spark, f"{store}/corrections")
    return flights if corrections is None else apply_corrections(flights, latest_corrections(corrections))


# Reference SQL (DuckDB) over views ``flights``, ``flight_csv_lines`` and ``flight_corrections``.
REFRESH_FLIGHTS_STORE_SQL = f"""
WITH arrived AS (SELECT * FROM flights UNION ALL SELECT * EXCLUDE (line_id) FROM ({INGEST_FLIGHT_CSV_SQL}))
{APPLY_FLIGHT_CORRECTIONS_SQL.replace("WITH c", ", c", 1).replace("FROM flights f", "FROM arrived f")}"""
