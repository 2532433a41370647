"""Reading the monthly flights CSV lines into a typed table, with a quarantine.

Accepted and rejected lines come out of the same parse (see
:mod:`contrail.functions.records`), so the two outputs always partition the data
lines exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.records import typed_records
from contrail.functions.text import parse_once, parse_quoted_fields, strip_trailing_cr
from contrail.functions.values import (
    parse_bigint,
    parse_boolean,
    parse_double,
    parse_int,
    parse_iso_date,
)
from contrail.sources.schemas import FLIGHTS_SCHEMA


def csv_data_lines(lines: DataFrame, header_first_field: str = "FlightDate") -> DataFrame:
    """Data lines only (blank and header lines removed), with quote-aware ``_fields``."""
    text = strip_trailing_cr("line")
    df = lines.withColumn("_text", text)
    df = parse_once(df, parse_quoted_fields(F.col("_text")), "_fields")
    return df.filter((F.col("_text") != "") & (F.get("_fields", 0) != header_first_field))


def parse_flight_csv(lines: DataFrame, schema: T.StructType = FLIGHTS_SCHEMA) -> DataFrame:
    """Every data line with its typed columns and ``reason`` (NULL when accepted)."""
    return typed_records(lines, schema)


def accepted_flights(parsed: DataFrame, schema: T.StructType = FLIGHTS_SCHEMA) -> DataFrame:
    """The accepted lines as typed flight rows with their ``line_id``."""
    return parsed.filter(F.col("reason").isNull()).select("line_id", *schema.names)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """The rejected lines: ``line_id``, ``source_file``, ``reason``."""
    return parsed.filter(F.col("reason").isNotNull()).select("line_id", "source_file", "reason")


# Candidate types for inference, in the order they are tried.
_INFERENCE_ORDER: list[tuple[str, object]] = [
    ("boolean", parse_boolean),
    ("int", parse_int),
    ("bigint", parse_bigint),
    ("double", parse_double),
    ("date", parse_iso_date),
]


def infer_csv_schema(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The type inference would give each column: ``list_position``, ``column_name``, ``inferred_type``.

    Every data line counts, malformed ones included; fields past the last
    column are ignored and missing ones count as empty. A column takes the
    first of boolean, int, bigint, double, date that all its non-empty values
    fit, else string (also when it has no non-empty value).

    Fields are exploded to (position, value) rows and aggregated per
    position with map-side partials, so the shuffle carries one row per
    position and task.
    """
    n = len(columns)
    values = csv_data_lines(lines).select(F.posexplode(F.slice("_fields", 1, n)).alias("pos", "v"))
    flags = (
        values.filter(F.col("v") != "")
        .groupBy("pos")
        .agg(*[F.bool_and(parse(F.col("v")).isNotNull()).alias(name) for name, parse in _INFERENCE_ORDER])
    )
    chosen = F.lit("string")
    for name, _ in reversed(_INFERENCE_ORDER):
        chosen = F.when(F.coalesce(F.col(name), F.lit(False)), F.lit(name)).otherwise(chosen)
    names = F.array(*[F.lit(c) for c in columns])
    positions = lines.sparkSession.range(n).select(F.col("id").cast("int").alias("pos"))
    return positions.join(flags, "pos", "left").select(
        (F.col("pos") + 1).alias("list_position"),
        F.get(names, F.col("pos")).alias("column_name"),
        chosen.alias("inferred_type"),
    )
