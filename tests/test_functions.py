"""Column expressions: splitting and strict value parsing, with odd inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from contrail.functions import (
    count_char,
    date_in_name,
    normalize_name,
    parse_boolean,
    parse_double,
    parse_int,
    parse_iso_date,
    parse_quoted_fields,
    split_plain,
    strip_trailing_cr,
)


def values(spark, items, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(items)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_strict_dates(spark):
    got = values(spark, ["2021-02-28", "2021-02-29", "2020-02-29", "2021-13-01", "2021-1-05", " 2021-01-05", "2021/01/05", None], parse_iso_date)
    assert got == [dt.date(2021, 2, 28), None, dt.date(2020, 2, 29), None, None, None, None, None]


def test_strict_numbers_and_booleans(spark):
    assert values(spark, ["12", "+12", "-3", " 12", "1.0", "2147483648", ""], parse_int) == [12, 12, -3, None, None, None, None]
    assert values(spark, ["1312.0", "-4", ".5", "5.", "N/A", "1e5", "NaN", " 1.0"], parse_double) == [1312.0, -4.0, 0.5, 5.0, None, None, None, None]
    assert values(spark, ["True", "FALSE", "true ", "yes", None], parse_boolean) == [True, False, None, None, None]


def test_splitting(spark):
    # Made-up lines, some deliberately malformed.
    lines = ['a,"b, c",d', "", "a,,b,", '"x""y",z', 'p,"open, end', '"q" ,r', "plain\r"]
    quoted = values(spark, lines, lambda c: parse_quoted_fields(strip_trailing_cr(c)))
    assert quoted == [["a", "b, c", "d"], [""], ["a", "", "b", ""], ['x"y', "z"], ["p", "open, end"], ["q ", "r"], ["plain"]]
    plain = values(spark, lines, split_plain)
    assert plain[0] == ["a", '"b', ' c"', "d"] and plain[1] == [""]


def test_small_helpers(spark):
    assert values(spark, ['a"b"c', "none"], lambda c: count_char(c, '"')) == [2, 0]
    assert values(spark, ["flight_log/p000/2021-11-03.txt", "no-date.txt"], date_in_name) == [dt.date(2021, 11, 3), None]
    assert values(spark, ["  Albany, NY\t", "ALBANY, ny", "Zürich, ZH"], normalize_name) == ["albany, ny", "albany, ny", "zürich, zh"]
