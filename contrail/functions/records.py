"""Typed rows from CSV lines, with a reason for every line that can't be read.

One pattern tells regular lines, nearly all, from the others: every field has
the form of its column. Spark's CSV parser converts such a line at once. Only other
lines are split by the rules of :mod:`contrail.functions.text` first, put into
regular form where that is possible, and tried again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.text import count_char, parse_once, parse_quoted_fields, strip_trailing_cr

REASON_UNBALANCED = "unbalanced_quote"
REASON_FIELD_COUNT = "field_count"
REASON_BAD_VALUE = "bad_value"

# The form of a field of each type; whether a day exists or a number fits is left to the parser.
FORMS = {
    T.DateType: r"\d{4}-\d{2}-\d{2}",
    T.IntegerType: r"[+-]?\d+",
    T.LongType: r"[+-]?\d+",
    T.DoubleType: r"[+-]?(?:\d+\.?\d*|\.\d+)",
    T.BooleanType: r"(?i:true|false)",
    T.StringType: r'"[^"]*+(?:""[^"]*+)*+"|[^",]++',
}


def record_pattern(schema: T.StructType) -> str:
    return "^" + ",".join(f"(?:{FORMS[type(f.dataType)]})?+" for f in schema.fields) + r"\z"


def _as_line(fields: Column) -> Column:
    """Fields as a CSV line, with quotes only where a field needs them."""
    quote = F.lit('"')
    quoted = F.transform(
        fields, lambda f: F.when(f.rlike('[",]'), F.concat(quote, F.replace(f, quote, F.lit('""')), quote)).otherwise(f)
    )
    return F.array_join(quoted, ",")


def typed_records(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """``line_id, source_file``, the columns of ``schema`` and ``reason`` of every data line.

    Blank lines and header lines (first field equal to the first column's
    name) are no data. A line is read when its double quotes are balanced, it
    has as many fields as the header and every non-empty field parses as its column's
    type; then ``reason`` is NULL. Else all columns are NULL and ``reason`` is
    the first of ``unbalanced_quote``, ``field_count`` and ``bad_value`` that holds.
    Empty fields are NULL.

    ``lines`` has ``line_id, source_file, line``. With a column ``header``, the first line of
    each file, fields belong to the columns that the header names; columns
    that a file lacks are NULL, and those that the schema lacks are left out.
    """
    names, pattern, text = schema.names, record_pattern(schema), F.col("_text")
    df = parse_once(lines, strip_trailing_cr("line"), "_text")
    own_order = F.col("header") == ",".join(names) if "header" in lines.columns else F.lit(True)
    df = parse_once(df, own_order & text.rlike(pattern), "_regular")
    df = parse_once(df, F.when(~F.col("_regular"), parse_quoted_fields(text)), "_split")
    width, fields = F.lit(len(names)), F.col("_split")
    if "header" in lines.columns:
        header = parse_quoted_fields(strip_trailing_cr("header"))
        named = F.array(*[F.coalesce(F.get(fields, (F.array_position(header, name) - 1).cast("int")), F.lit("")) for name in names])
        moved = ~own_order & F.array_contains(header, names[0])
        width = F.when(moved, F.size(header)).otherwise(width)
        fields = F.when(moved & (F.size("_split") == width), named).otherwise(fields)
        df = parse_once(df, F.when(~F.col("_regular"), fields), "_fields")
    else:
        df = df.withColumnRenamed("_split", "_fields").withColumn("_split", F.col("_fields"))
    df = df.filter(F.col("_regular") | ((text != "") & (F.get("_fields", 0) != names[0])))
    unbalanced = count_char(text, '"') % 2 == 1
    fits = ~unbalanced & (F.size("_split") == width)
    record = F.when(F.col("_regular"), text).when(fits, _as_line(F.col("_fields")))
    df = parse_once(df, record, "_record")
    usable = F.when(F.col("_regular") | F.col("_record").rlike(pattern), F.col("_record"))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    options = {"escape": '"', "dateFormat": "yyyy-MM-dd", "columnNameOfCorruptRecord": "_bad"}
    df = parse_once(df, F.from_csv(usable, f"{columns}, _bad string", options), "_typed")
    bad = F.col("_typed").isNull() | F.col("_typed._bad").isNotNull()
    reason = (
        F.when(~F.col("_regular") & unbalanced, REASON_UNBALANCED)
        .when(~F.col("_regular") & ~fits, REASON_FIELD_COUNT)
        .when(bad, REASON_BAD_VALUE)
    )
    values = [F.when(~bad, F.col(f"_typed.`{name}`")).alias(name) for name in names]
    return df.select("line_id", "source_file", *values, reason.alias("reason"))
