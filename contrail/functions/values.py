"""Strict typed parsing of text fields.

Spark's casts are lenient (they trim white space, and ``to_date`` accepts
one-digit months in some patterns), so every parser here first checks the
exact text shape with a regular expression and only then casts. A value that
does not parse gives NULL; callers compare that with the input to tell a bad
value from an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"
INTEGER = r"^[+-]?\d+\z"
DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)\z"
BOOLEAN_WORDS = ("true", "false")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _matches(s: Column, pattern: str) -> Column:
    return F.regexp_like(s, F.lit(pattern))


def parse_iso_date(s: str | Column) -> Column:
    """Date of an exact ``yyyy-mm-dd`` string naming a real calendar day, else NULL."""
    c = _col(s)
    return F.when(_matches(c, ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def is_valid_iso_date(s: str | Column) -> Column:
    """True when the string is an exact ``yyyy-mm-dd`` real calendar day (NULL gives false)."""
    return F.coalesce(parse_iso_date(s).isNotNull(), F.lit(False))


def parse_int(s: str | Column) -> Column:
    """32-bit integer of a plain digit string with an optional sign, else NULL."""
    c = _col(s)
    return F.when(_matches(c, INTEGER), c.try_cast(T.IntegerType()))


def parse_bigint(s: str | Column) -> Column:
    """64-bit integer of a plain digit string with an optional sign, else NULL."""
    c = _col(s)
    return F.when(_matches(c, INTEGER), c.try_cast(T.LongType()))


def parse_double(s: str | Column) -> Column:
    """Double of a plain decimal number such as ``1312.0`` or ``-4``, else NULL."""
    c = _col(s)
    return F.when(_matches(c, DECIMAL), c.try_cast(T.DoubleType()))


def parse_boolean(s: str | Column) -> Column:
    """Boolean of ``true`` or ``false`` in any case, else NULL."""
    c = F.lower(_col(s))
    return F.when(c == "true", F.lit(True)).when(c == "false", F.lit(False))


def parse_as(s: str | Column, data_type: T.DataType) -> Column:
    """Strictly parses a string as one of the flight table's column types."""
    if isinstance(data_type, T.DateType):
        return parse_iso_date(s)
    if isinstance(data_type, T.IntegerType):
        return parse_int(s)
    if isinstance(data_type, T.LongType):
        return parse_bigint(s)
    if isinstance(data_type, T.DoubleType):
        return parse_double(s)
    if isinstance(data_type, T.BooleanType):
        return parse_boolean(s)
    if isinstance(data_type, T.StringType):
        return _col(s)
    raise TypeError(f"no text parser for {data_type.simpleString()}")


def date_in_name(name: str | Column) -> Column:
    """The first ``yyyy-mm-dd`` date inside a file name, as a date (NULL if none)."""
    found = F.regexp_extract(_col(name), r"(\d{4}-\d{2}-\d{2})", 1)
    return F.when(found != "", F.try_to_date(found, "yyyy-MM-dd"))
