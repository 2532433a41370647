"""Loading the monthly flights CSV files into the typed flights table.

:func:`ingest_new_csv_files` is the incremental loader: each run picks the
delivered files it has not loaded yet (in name order), writes their accepted
rows and their rejected lines into tables partitioned by source file, and
only then records the files in a manifest. A partition is overwritten, never
appended to, so a run that stops half way and is run again writes every row
exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark import StorageLevel
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators.flight_csv import (
    accepted_flights,
    infer_csv_schema,
    parse_flight_csv,
    quarantined_lines,
)
from contrail.plans.flight_reports import flight_summary_report
from contrail.session import checkpoint_root
from contrail.sources.schemas import FLIGHT_COLUMNS, FLIGHTS_SCHEMA
from contrail.sources.tables import read_if_present, read_written
from contrail.sources.writers import write_partitioned


def ingest_flight_csv(lines: DataFrame) -> DataFrame:
    """The accepted CSV lines as typed flight rows with their ``line_id``."""
    return accepted_flights(parse_flight_csv(lines))


def flight_csv_quarantine(lines: DataFrame) -> DataFrame:
    """The data lines that cannot be read as flights, with the reason."""
    return quarantined_lines(parse_flight_csv(lines))


def flight_summary_report_from_csv(lines: DataFrame) -> DataFrame:
    """The four report answers over the accepted CSV rows."""
    return flight_summary_report(ingest_flight_csv(lines))


def infer_flight_csv_schema(lines: DataFrame) -> DataFrame:
    """The type inference would give each header column, to spot spoiled columns."""
    return infer_csv_schema(lines, FLIGHT_COLUMNS)


def write_ingest(lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Parses CSV lines and writes accepted flights and rejected lines, each partitioned by file."""
    write_accepted_and_rejected(parse_flight_csv(lines), FLIGHT_COLUMNS, table_path, quarantine_path)


def write_accepted_and_rejected(parsed: DataFrame, columns: list[str], table_path: str, quarantine_path: str) -> None:
    """Writes rows without a ``reason`` and lines with one, each partitioned by file, from one parse.

    Both writes use dynamic partition overwrite keyed by ``source_file``, so
    repeating a write for the same files replaces their rows.
    """
    # Both writes read the same parse; it is kept (memory, spilling to disk)
    # for the two writes of this run only.
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = parsed.filter(F.col("reason").isNull()).select("line_id", *columns, "source_file")
        rejected = parsed.filter(F.col("reason").isNotNull()).select("line_id", "reason", "source_file")
        for df, path in ((accepted, table_path), (rejected, quarantine_path)):
            write_partitioned(df, path, ["source_file"])
    finally:
        parsed.unpersist()


def ingest_new_csv_files(
    lines: DataFrame,
    table_path: str,
    quarantine_path: str,
    manifest_path: str,
    max_files: int | None = None,
) -> int:
    """One incremental run: loads the files not yet in the manifest, at most ``max_files``.

    Returns the number of files loaded by this run (0 when there is nothing new).
    """
    spark = lines.sparkSession
    files = lines.select("source_file").distinct()
    checkpoint_root(spark)
    manifest = read_if_present(spark, manifest_path)
    if manifest is not None:
        files = files.join(manifest, "source_file", "left_anti")
    files = files.orderBy("source_file")
    if max_files is not None:
        files = files.limit(max_files)
    # A run's file list is small (file names only); it is checkpointed so the
    # table writes and the manifest agree on it.
    new_files = files.checkpoint()
    n, first, last = new_files.agg(F.count("*"), F.min("source_file"), F.max("source_file")).first()
    if n == 0:
        return 0
    # The range of names lets the scan skip the other files' row groups. The lines of a few files lie
    # close together, in the hands of a few tasks, so they are dealt to all before the costly parse.
    new_lines = lines.filter(F.col("source_file").between(first, last)).join(F.broadcast(new_files), "source_file", "left_semi")
    write_ingest(new_lines.hint("rebalance", F.col("line_id"), F.col("line")), table_path, quarantine_path)
    new_files.write.mode("append").parquet(manifest_path)
    return n


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The loaded flights table (``line_id`` and the 18 flight columns)."""
    schema = T.StructType([T.StructField("line_id", T.LongType()), *FLIGHTS_SCHEMA.fields])
    return read_written(spark, table_path, schema).select(*schema.names)  # without the partition column


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The rejected lines loaded so far (empty when no run rejected anything)."""
    rejected = read_if_present(spark, quarantine_path)
    if rejected is None:
        return spark.createDataFrame([], "line_id bigint, source_file string, reason string")
    return rejected.select("line_id", "source_file", "reason")


def incremental_paths(root: str) -> tuple[str, str, str]:
    """Table, quarantine and manifest folders under one root."""
    return (
        os.path.join(root, "flights"),
        os.path.join(root, "quarantine"),
        os.path.join(root, "loaded_files"),
    )


# Reference SQL (DuckDB) over a view ``flight_csv_lines``.
_CSV_PARSERS = {
    "date": "CASE WHEN regexp_full_match({v}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime({v}, '%Y-%m-%d') AS DATE) END",
    "int": "CASE WHEN regexp_full_match({v}, '[+-]?\\d+') THEN TRY_CAST({v} AS INTEGER) END",
    "bigint": "CASE WHEN regexp_full_match({v}, '[+-]?\\d+') THEN TRY_CAST({v} AS BIGINT) END",
    "double": "CASE WHEN regexp_full_match({v}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)') THEN TRY_CAST({v} AS DOUBLE) END",
    "boolean": "CASE lower({v}) WHEN 'true' THEN true WHEN 'false' THEN false END",
    "string": "{v}",
}
_CSV_TYPES = {
    "DateType()": "date",
    "IntegerType()": "int",
    "LongType()": "bigint",
    "DoubleType()": "double",
    "BooleanType()": "boolean",
    "StringType()": "string",
}

_CSV_DATA_LINES = r"""
texts AS (SELECT line_id, source_file, regexp_replace(line, '\r$', '') AS t FROM flight_csv_lines),
quoted AS (
    SELECT line_id, source_file, t,
           list_transform(
               regexp_extract_all(',' || t, ',("(?:[^"]|"")*"[^,]*|"[^"]*$|[^,]*)', 1),
               lambda x: CASE
                   WHEN NOT starts_with(x, '"') THEN x
                   WHEN regexp_matches(x, '^"((?:[^"]|"")*)"')
                   THEN replace(regexp_extract(x, '^"((?:[^"]|"")*)"', 1), '""', '"')
                        || regexp_replace(x, '^"((?:[^"]|"")*)"', '')
                   ELSE x[2:] END) AS f
    FROM texts
),
data AS (SELECT * FROM quoted WHERE t <> '' AND f[1] <> 'FlightDate')"""


def _csv_parsed_sql() -> str:
    typed, checks = [], []
    for i, field in enumerate(FLIGHTS_SCHEMA.fields, start=1):
        kind = _CSV_TYPES[repr(field.dataType)]
        raw = f"nullif(f[{i}], '')"
        expr = _CSV_PARSERS[kind].format(v=raw)
        typed.append(f"{expr} AS {field.name}")
        if kind != "string":
            checks.append(f"({raw} IS NULL OR ({expr}) IS NOT NULL)")
    reason = (
        "CASE WHEN (length(t) - length(replace(t, '\"', ''))) % 2 = 1 THEN 'unbalanced_quote' "
        f"WHEN len(f) <> {len(FLIGHTS_SCHEMA.fields)} THEN 'field_count' "
        f"WHEN NOT ({' AND '.join(checks)}) THEN 'bad_value' END"
    )
    return (
        f"WITH {_CSV_DATA_LINES},\nparsed AS (SELECT line_id, source_file, "
        + ", ".join(typed)
        + f", {reason} AS reason FROM data)"
    )


CSV_PARSED = _csv_parsed_sql()

INGEST_FLIGHT_CSV_SQL = f"""{CSV_PARSED}
SELECT line_id, {", ".join(FLIGHTS_SCHEMA.names)} FROM parsed WHERE reason IS NULL"""

FLIGHT_CSV_QUARANTINE_SQL = f"""{CSV_PARSED}
SELECT line_id, source_file, reason FROM parsed WHERE reason IS NOT NULL"""

INCREMENTAL_FLIGHT_CSV_INGEST_SQL = INGEST_FLIGHT_CSV_SQL

FLIGHT_SUMMARY_REPORT_FROM_CSV_SQL = f"""{CSV_PARSED},
flights AS (SELECT * FROM parsed WHERE reason IS NULL)
SELECT (SELECT airline FROM (
            SELECT Airline AS airline, count(*) AS n FROM flights WHERE Cancelled AND Month = 9
            GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 1)) AS airline,
       (SELECT count(*) FROM flights
         WHERE FlightDate BETWEEN DATE '2021-11-20' AND DATE '2021-11-30' AND Diverted) AS diverted_flights,
       (SELECT avg(AirTime) FROM flights
         WHERE OriginCityName = 'Nashville, TN' AND DestCityName = 'Chicago, IL') AS avg_airtime,
       (SELECT count(*) FROM (SELECT DISTINCT FlightDate FROM flights WHERE DepTime IS NULL)) AS missing_dates"""


def _infer_sql() -> str:
    fits = ", ".join(
        f"bool_and(({_CSV_PARSERS[k].format(v='v')}) IS NOT NULL) AS {k}_ok"
        for k in ("boolean", "int", "bigint", "double", "date")
    )
    names = ", ".join(f"'{c}'" for c in FLIGHT_COLUMNS)
    choice = (
        "CASE WHEN f.boolean_ok THEN 'boolean' WHEN f.int_ok THEN 'int' WHEN f.bigint_ok THEN 'bigint' "
        "WHEN f.double_ok THEN 'double' WHEN f.date_ok THEN 'date' ELSE 'string' END"
    )
    return f"""WITH {_CSV_DATA_LINES},
vals AS (SELECT unnest(f[1:{len(FLIGHT_COLUMNS)}]) AS v, generate_subscripts(f[1:{len(FLIGHT_COLUMNS)}], 1) AS pos FROM data),
flags AS (SELECT pos, {fits} FROM vals WHERE v <> '' GROUP BY pos)
SELECT CAST(p.pos AS INTEGER) AS list_position, [{names}][p.pos] AS column_name,
       {choice} AS inferred_type
FROM (SELECT range + 1 AS pos FROM range({len(FLIGHT_COLUMNS)})) p LEFT JOIN flags f ON f.pos = p.pos"""


INFER_FLIGHT_CSV_SCHEMA_SQL = _infer_sql()
