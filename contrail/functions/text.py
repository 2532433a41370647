"""Column expressions for splitting raw delimited lines.

Everything here builds JVM-side expressions (regular expressions, ``split``,
higher-order ``transform``), so parsing never leaves the executor JVM and
no row is handed to Python. The plain split is compiled with the rest of the
stage; the higher-order ``transform`` used for quoted lines is evaluated
without code generation, which is why unquoted lines skip it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One CSV field after a leading comma: a quoted section (with "" as an
# escaped quote) plus any text up to the next comma, or an unclosed quoted
# field running to the end of the line, or plain text up to a comma.
# Possessive repeats keep the match from recursing, however long the field is.
_QUOTED_FIELD = r',("[^"]*+(?:""[^"]*+)*+"[^,]*|"[^"]*$|[^,]*)'
# The quoted section at the start of a field, and its inside.
_QUOTED_HEAD = r'^"([^"]*+(?:""[^"]*+)*+)"'


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_cr(line: str | Column) -> Column:
    """Removes one carriage return at the very end of a line."""
    c = _col(line)
    return F.when(c.endswith("\r"), F.left(c, F.length(c) - 1)).otherwise(c)


def split_plain(line: str | Column) -> Column:
    """Splits on every comma, ignoring quotes and keeping empty fields.

    A blank line gives one empty field, as ``str.split(",")`` does.
    """
    return F.split(_col(line), ",", -1)


def split_quoted(line: str | Column) -> Column:
    """Splits a CSV line where a field starting with a double quote may hold commas.

    The quotes stay on the fields; :func:`unquote` removes them. Nothing is
    trimmed, and a blank line gives one empty field.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(_QUOTED_FIELD), 1)


def unquote(x: Column) -> Column:
    """The value of a field: a leading quoted section loses its quotes ("" becomes ").

    Text after the closing quote is kept as it is, and an unclosed quote
    loses only its opening quote, as common CSV readers do. Fields that do
    not start with a quote are returned unchanged.
    """
    # The common case, "text" with no other quote, needs no regular expression.
    simple = x.endswith('"') & (F.length(x) >= 2) & (count_char(x, '"') == 2)
    closed = F.regexp_like(x, F.lit(_QUOTED_HEAD))
    inside = F.replace(F.regexp_extract(x, _QUOTED_HEAD, 1), F.lit('""'), F.lit('"'))
    rest = F.regexp_replace(x, _QUOTED_HEAD, "")
    return (
        F.when(~x.startswith('"'), x)
        .when(simple, F.substring(x, F.lit(2), F.length(x) - 2))
        .when(closed, F.concat(inside, rest))
        .otherwise(F.substring(x, 2, 2**31 - 1))
    )


def parse_quoted_fields(line: str | Column) -> Column:
    """Quote-aware fields of a line, with quotes removed from quoted fields.

    Lines without a double quote (nearly all) take the plain split; only
    lines with quotes pay for the regular expression.
    """
    c = _col(line)
    return F.when(F.instr(c, '"') == 0, split_plain(c)).otherwise(F.transform(split_quoted(c), unquote))


def count_char(s: str | Column, ch: str) -> Column:
    """Number of occurrences of one character in a string."""
    c = _col(s)
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based) of an array, NULL when the array is shorter."""
    return F.get(fields, i)


def normalize_name(s: str | Column) -> Column:
    """Trims Unicode white space at both ends and lower-cases."""
    return F.lower(F.regexp_replace(_col(s), r"(?U)^\s+|\s+$", ""))


def parse_once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Adds ``expr`` as column ``name``, evaluated exactly once per row.

    Catalyst pushes filters below projections by substituting the projected
    expression into every reference, which would run an expensive parse (a
    regex split with a lambda) once per reference. A one-row generator is a
    barrier the optimizer does not push filters through.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))
