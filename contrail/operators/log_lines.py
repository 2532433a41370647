"""Parsing and cleaning of the raw flight log (``FlightDate,Airline,Origin`` lines).

Two readings of a line are supported:

* the *positional* reading splits on every comma, ignoring quotes, and takes
  fields 1-3 as exact strings; empty fields are values and header lines are
  data. This is how the co-occurrence report reads the log.
* the *clean* reading is quote-aware (a quoted airline name keeps its
  comma), drops header lines and lines without an origin, and turns empty
  date or airline fields into NULL.

All parsing is per line and JVM-side (split, regex, ``transform``): a narrow
stage with no shuffle of its own. Each line is split once (see
:func:`contrail.functions.text.parse_once`) however many fields are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.text import parse_once, parse_quoted_fields, split_plain, strip_trailing_cr
from contrail.functions.values import date_in_name, is_valid_iso_date, parse_iso_date
from contrail.sources.schemas import LOG_HEADER

LOG_COLUMNS = ["flight_date", "airline", "origin"]


def with_plain_fields(lines: DataFrame) -> DataFrame:
    """Adds ``_fields`` (plain comma split of the line without its trailing CR), split once per line."""
    return parse_once(lines, split_plain(strip_trailing_cr("line")), "_fields")


def parse_flight_lines(lines: DataFrame, on_short: str = "drop", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Positional reading: ``line_id``, ``flight_date``, ``airline``, ``origin`` strings.

    Lines with fewer than three fields (blank lines included) are dropped with
    ``on_short="drop"``; with ``on_short="error"`` the query fails on the
    first such line, as a strict batch job would.
    """
    df = with_plain_fields(lines)
    n = F.size("_fields")
    if on_short == "drop":
        df = df.filter(n >= 3)
    elif on_short == "error":
        df = df.withColumn(
            "_fields",
            F.when(n >= 3, F.col("_fields")).otherwise(
                F.raise_error(F.concat(F.lit("log line with fewer than three fields: "), F.col("line")))
            ),
        )
    else:
        raise ValueError(f"unknown on_short mode {on_short!r}")
    return df.select(
        *dict.fromkeys(keep),
        *[F.get("_fields", i).alias(name) for i, name in enumerate(LOG_COLUMNS)],
    )


def count_flight_lines(lines: DataFrame) -> DataFrame:
    """Lines per ``flight_date``, ``origin`` and ``airline`` in the positional reading; short lines are dropped.

    Equal lines are counted first, so each is split once however often it occurs.
    """
    counts = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n"))
    rows = parse_flight_lines(counts, keep=("n",))
    return rows.groupBy("flight_date", "origin", "airline").agg(F.sum("n").alias("n"))


def short_lines(lines: DataFrame) -> DataFrame:
    """Lines with fewer than three plain fields: ``line_id``, ``source_file``, ``n_fields``."""
    df = with_plain_fields(lines).withColumn("n_fields", F.size("_fields").cast("int"))
    return df.filter(F.col("n_fields") < 3).select("line_id", "source_file", "n_fields")


def clean_delimited_rows(
    lines: DataFrame,
    columns: Sequence[str],
    required: Sequence[str],
    header_first_field: str,
    keep: Sequence[str] = ("line_id",),
) -> DataFrame:
    """Quote-aware cleaning of delimited lines into named string columns.

    A line is dropped when it has fewer fields than ``columns``, when its
    first field equals ``header_first_field`` (a header line), or when a
    ``required`` column is empty. Extra fields are ignored; other empty
    fields become NULL; nothing is trimmed.
    """
    df = parse_once(lines, parse_quoted_fields(strip_trailing_cr("line")), "_fields")
    cond = (F.size("_fields") >= len(columns)) & (F.get("_fields", 0) != header_first_field)
    for name in required:
        cond = cond & (F.get("_fields", list(columns).index(name)) != "")
    df = df.filter(cond)
    out = [F.nullif(F.get("_fields", i), F.lit("")).alias(name) for i, name in enumerate(columns)]
    return df.select(*keep, *out)


def clean_flight_log(lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """The cleaned log: ``line_id``, ``flight_date``, ``airline``, ``origin``.

    Header lines, lines under three fields and lines with an empty origin are
    dropped; empty dates and airlines become NULL; dates are not checked.
    """
    return clean_delimited_rows(
        lines, LOG_COLUMNS, required=["origin"], header_first_field="FlightDate", keep=keep
    )


def bad_dates(clean: DataFrame) -> DataFrame:
    """Cleaned rows whose date is NULL or not an exact real ``yyyy-mm-dd`` day."""
    return clean.filter(~is_valid_iso_date("flight_date"))


def with_valid_dates(clean: DataFrame) -> DataFrame:
    """Cleaned rows with a valid date, with ``flight_day`` as a DATE."""
    return clean.filter(is_valid_iso_date("flight_date")).withColumn(
        "flight_day", parse_iso_date("flight_date")
    )


def with_lateness(clean_valid: DataFrame) -> DataFrame:
    """Adds ``file_date`` (date in the file name) and ``days_late`` (file date minus flight day)."""
    return clean_valid.withColumn("file_date", date_in_name("source_file")).withColumn(
        "days_late", F.datediff("file_date", "flight_day")
    )


def count_on_time_lines(lines: DataFrame, max_days_late: int = 7) -> DataFrame:
    """Lines per ``flight_day``, ``origin`` and ``airline`` that came at most ``max_days_late`` days late.

    Lines without a valid date or an airline are left out; a file without a date in its name is never late.
    Equal lines of a file are counted first, so dates are read once per count and not once per line.
    """
    clean = clean_flight_log(lines, keep=("source_file",)).filter(F.col("airline").isNotNull())
    counts = clean.groupBy("source_file", *LOG_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    late = F.datediff(date_in_name("source_file"), parse_iso_date("flight_date"))
    # Read behind a generator: filters on the dates would else move below the count.
    dated = parse_once(counts, F.struct(parse_iso_date("flight_date").alias("day"), late.alias("late")), "_read")
    on_time = dated.filter(F.col("_read.day").isNotNull() & F.coalesce(F.col("_read.late") <= max_days_late, F.lit(True)))
    return on_time.groupBy(F.col("_read.day").alias("flight_day"), "origin", "airline").agg(F.sum("n").alias("n"))


def late_lines(clean: DataFrame) -> DataFrame:
    """Valid-date lines delivered in a file dated after their flight date."""
    df = with_lateness(with_valid_dates(clean))
    return df.filter(F.col("days_late") > 0).select(
        "line_id", "source_file", F.col("flight_day").alias("flight_date"), F.col("days_late").cast("int")
    )


def file_stats(lines: DataFrame) -> DataFrame:
    """Per delivered file: lines, header lines, short lines, clean lines and late lines.

    One pass over the lines and one grouped aggregate: every measure is a
    per-line flag, so nothing is joined.
    """
    text = strip_trailing_cr("line")
    plain = split_plain(text)
    quoted = parse_quoted_fields(text)
    is_clean = (
        (F.size(quoted) >= 3) & (F.get(quoted, 0) != "FlightDate") & (F.get(quoted, 2) != "")
    )
    flight_day = parse_iso_date(F.nullif(F.get(quoted, 0), F.lit("")))
    is_late = is_clean & flight_day.isNotNull() & (
        F.datediff(date_in_name("source_file"), flight_day) > 0
    )
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(text == LOG_HEADER).alias("n_headers"),
        F.count_if(F.size(plain) < 3).alias("n_short"),
        F.count_if(is_clean).alias("n_clean"),
        F.count_if(F.coalesce(is_late, F.lit(False))).alias("n_late"),
    )
