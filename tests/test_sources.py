"""Raw text and CSV readers, relational building blocks and writers."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from contrail.operators import relational as R
from contrail.plans import log_reports
from contrail.sources import FLIGHTS_SCHEMA, scan_csv, scan_text_lines


def write_text(path, lines):
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")


def test_pairs_from_text_files_in_both_orientations(spark):
    # Made-up log files written for the test.
    folder = tempfile.mkdtemp(prefix="log-")
    write_text(os.path.join(folder, "2021-01-01.txt"), ["2021-01-01,Beta,XXX", "2021-01-01,Alpha,XXX", "2021-01-01,Alpha,XXX"])
    write_text(os.path.join(folder, "2021-01-02.txt"), ["2021-01-02,Alpha,XXX"] * 2 + ["2021-01-02,Beta,XXX"] * 3 + [""])
    lines = scan_text_lines(spark, folder, with_order=True)
    assert lines.count() == 9
    assert sorted(map(tuple, log_reports.airline_pair_cooccurrence(lines).collect())) == [("Alpha", "Beta", 3)]
    first_seen = log_reports.airline_pair_cooccurrence_first_seen(lines, order_col="line_order")
    assert sorted(map(tuple, first_seen.collect())) == [("Alpha", "Beta", 2), ("Beta", "Alpha", 1)]
    assert log_reports.flight_log_short_lines(lines).count() == 1


def test_scan_csv_with_and_without_schema(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    header = ",".join(FLIGHTS_SCHEMA.names)
    row = '2021-09-01,9,Alpha,AAA,"Nashville, TN",BBB,"Chicago, IL",True,False,900,,,,,,500.0,1,T1'
    bad = row.replace("2021-09-01", "2021-09-xx")
    write_text(os.path.join(folder, "a.csv"), [header, row])
    typed = scan_csv(spark, folder, FLIGHTS_SCHEMA)
    got = typed.first()
    assert got.OriginCityName == "Nashville, TN" and got.Cancelled is True and got.FlightDate == dt.date(2021, 9, 1)
    inferred = scan_csv(spark, folder)
    assert dict(inferred.dtypes)["Cancelled"] == "boolean"
    write_text(os.path.join(folder, "b.csv"), [header, bad])
    assert dict(scan_csv(spark, folder).dtypes)["FlightDate"] == "string"


def flights(spark, rows):
    return spark.createDataFrame(rows, FLIGHTS_SCHEMA)


def row(date, month, airline, cancelled=False, diverted=False, dep=900.0, air=60.0, origin="Nashville, TN", dest="Chicago, IL"):
    return (date, month, airline, "AAA", origin, "BBB", dest, cancelled, diverted, 900, dep, 0.0, 1000.0, 0.0, air, 500.0, 1, "T1")


def test_relational_blocks(spark):
    # Made-up flights with NULLs and NaNs.
    d = dt.date
    df = flights(
        spark,
        [
            row(d(2021, 9, 1), 9, "Beta", cancelled=True),
            row(d(2021, 9, 2), 9, "Alpha", cancelled=True),
            row(d(2021, 9, 2), 9, None, cancelled=True),
            row(d(2021, 11, 20), 11, "Alpha", diverted=True, dep=None),
            row(d(2021, 11, 30), 11, "Alpha", diverted=None, dep=None),
            row(None, None, "Alpha", dep=None, air=None),
            row(d(2021, 11, 21), 11, "Alpha", dep=float("nan"), air=float("nan")),
        ],
    )
    assert R.select_columns(df, "Airline").count() == 7
    assert R.filter_flag_in_month(df, "Cancelled", 9).count() == 3
    assert R.filter_flag_in_month(df, "Cancelled", 9, year=2020).count() == 0
    assert R.filter_flag_in_date_range(df, "Diverted", "2021-11-20", "2021-11-30").count() == 1
    assert R.filter_missing(df, "DepTime").count() == 3
    counts = R.count_by_key(R.filter_flag_in_month(df, "Cancelled", 9), "Airline")
    assert counts.count() == 3
    assert tuple(R.top_by_count(counts, "Airline").first()) == ("Alpha", 1)
    assert R.count_rows(df.limit(0)).first()[0] == 0
    assert R.distinct_values(R.filter_missing(df, "DepTime"), "FlightDate").count() == 3
    avg = R.avg_column(R.filter_route(df.filter(F.col("FlightDate") < dt.date(2021, 11, 21)), "Nashville, TN", "Chicago, IL"), "AirTime")
    assert avg.first()[0] == 60.0


def test_timestamps_keep_the_whole_last_day(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2021, 11, 30, 18, 0), True)], "FlightDate timestamp, Diverted boolean"
    )
    assert R.filter_flag_in_date_range(df, "Diverted", "2021-11-20", "2021-11-30").count() == 1
