"""Thin relational building blocks: projections, filters, grouped counts, arg-max.

Each function returns a lazy DataFrame, so Catalyst pushes the filters and
the column lists into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Keeps the named columns and every row, duplicates included."""
    return df.select(*cols)


def filter_flag_in_month(
    df: DataFrame, flag: str, month: int, year: int | None = None
) -> DataFrame:
    """Rows whose boolean ``flag`` is true in stored ``Month``, optionally in a year of ``FlightDate``."""
    cond = F.col(flag) & (F.col("Month") == month)
    if year is not None:
        cond = cond & (F.year("FlightDate") == year)
    return df.filter(cond)


def filter_flag_in_date_range(df: DataFrame, flag: str, start: str, end: str) -> DataFrame:
    """Rows whose ``flag`` is true with ``FlightDate`` in [start, end], both ends included."""
    day = F.col("FlightDate").cast("date")
    return df.filter(day.between(F.lit(start).cast("date"), F.lit(end).cast("date")) & F.col(flag))


def filter_route(df: DataFrame, origin_city: str, dest_city: str) -> DataFrame:
    """One directed city pair, by exact and case-sensitive match."""
    return df.filter((F.col("OriginCityName") == origin_city) & (F.col("DestCityName") == dest_city))


def filter_missing(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL (a NaN is a value, not missing)."""
    return df.filter(F.col(col).isNull())


def count_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Rows per key; NULL is a key of its own."""
    return df.groupBy(*keys).count()


def count_rows(df: DataFrame, name: str = "count") -> DataFrame:
    """One row with the number of rows (0 on empty input)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def avg_column(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """One row with the mean of the non-NULL values (NULL when there are none)."""
    return df.agg(F.avg(col).alias(name or f"avg_{col}"))


def distinct_values(df: DataFrame, *cols: str) -> DataFrame:
    """Exact distinct values; NULL is kept as one value."""
    return df.select(*cols).distinct()


def top_by_count(counts: DataFrame, key: str, count_col: str = "count") -> DataFrame:
    """The row with the largest count; ties go to the smallest key, a NULL key loses ties.

    Planned as ``TakeOrderedAndProject`` with one row kept per task.
    """
    return counts.orderBy(F.desc(count_col), F.asc_nulls_last(key)).limit(1)
