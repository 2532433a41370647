"""The four flight answers, CSV parsing and corrections on small hand-built tables."""

from __future__ import annotations

import datetime as dt

from contrail.operators.flight_csv import parse_flight_csv
from contrail.plans import csv_ingest, flight_reports, revisions
from contrail.sources.schemas import CORRECTIONS_SCHEMA, FLIGHT_COLUMNS, FLIGHTS_SCHEMA

HEADER = ",".join(FLIGHT_COLUMNS)


def csv_line(date, month, airline, origin_city, dest_city, cancelled, diverted, dep, air):
    return (
        f'{date},{month},{airline},AAA,"{origin_city}",BBB,"{dest_city}",{cancelled},{diverted},'
        f"900,{dep},0.0,1000.0,0.0,{air},500.0,1,T1"
    )


# Made-up flights covering the edge cases of the four answers.
EDGE_ROWS = [
    csv_line("2021-09-01", 9, "Alpha", "Nashville, TN", "Chicago, IL", "True", "False", "", ""),
    csv_line("2021-09-01", 9, "Alpha", "Houston, TX", "Chicago, IL", "True", "False", "", ""),
    csv_line("2021-09-30", 9, "Beta", "Houston, TX", "Chicago, IL", "True", "False", "", ""),
    csv_line("2020-09-10", 9, "Beta", "Houston, TX", "Chicago, IL", "True", "False", "", ""),
    csv_line("2020-09-11", 9, "Beta", "Houston, TX", "Chicago, IL", "True", "False", "", ""),
    csv_line("2021-10-01", 10, "Alpha", "Houston, TX", "Chicago, IL", "True", "False", "", ""),
    csv_line("2021-11-19", 11, "Alpha", "Nashville, TN", "Chicago, IL", "False", "True", "900.0", ""),
    csv_line("2021-11-20", 11, "Alpha", "Nashville, TN", "Chicago, IL", "False", "True", "905.0", "60.0"),
    csv_line("2021-11-30", 11, "Beta", "Nashville, TN", "Chicago, IL", "False", "True", "2300.0", "75.0"),
    csv_line("2021-12-01", 12, "Beta", "Chicago, IL", "Nashville, TN", "False", "True", "700.0", "500.0"),
    csv_line("2021-11-25", 11, "Beta", "nashville, tn", "Chicago, IL", "False", "", "800.0", "400.0"),
    csv_line("", "", "Gamma", "Houston, TX", "Chicago, IL", "False", "False", "", ""),
]


def csv_lines(spark, lines):
    rows = [(i + 1, "flights_csv/2021-12.csv", line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, source_file string, line string")


def edge_flights(spark):
    return csv_ingest.ingest_flight_csv(csv_lines(spark, [HEADER, *EDGE_ROWS])).drop("line_id")


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return tuple(rows[0])


def test_edge_table_reads_every_row(spark):
    assert edge_flights(spark).count() == 12


def test_four_answers(spark):
    f = edge_flights(spark)
    assert one(flight_reports.most_cancelled_airline(f)) == ("Beta", 3)
    assert one(flight_reports.most_cancelled_airline(f, year=2021)) == ("Alpha", 2)
    assert one(flight_reports.diverted_flight_count(f)) == (2,)
    assert one(flight_reports.route_avg_airtime(f)) == (67.5,)
    assert one(flight_reports.missing_departure_dates(f)) == (6,)
    assert one(flight_reports.flight_summary_report(f)) == ("Beta", 2, 67.5, 6)


def test_tie_goes_to_the_first_name(spark):
    f = edge_flights(spark).filter("FlightDate IS NULL OR FlightDate <> DATE '2020-09-11'")
    assert one(flight_reports.most_cancelled_airline(f)) == ("Alpha", 2)


def test_summary_on_an_empty_table(spark):
    empty = spark.createDataFrame([], FLIGHTS_SCHEMA)
    assert one(flight_reports.flight_summary_report(empty)) == (None, 0, None, 0)
    assert flight_reports.most_cancelled_airline(empty).count() == 0


def test_csv_quarantine_reasons(spark):
    good = EDGE_ROWS[0]
    # Deliberately damaged copies of a made-up line, one fault each.
    lines = [
        HEADER,
        good,
        "",
        good.replace('"Nashville, TN"', 'Nashville, TN"'),
        good + ",extra",
        good.replace("2021-09-01", "2021-02-30"),
        good.replace(",900,", ",9x0,"),
        good.replace("True", "TRUE"),
        HEADER + "\r",
    ]
    parsed = {r.line_id: r.reason for r in parse_flight_csv(csv_lines(spark, lines)).collect()}
    assert parsed == {2: None, 4: "unbalanced_quote", 5: "field_count", 6: "bad_value", 7: "bad_value", 8: None}
    quarantine = {r.line_id: r.reason for r in csv_ingest.flight_csv_quarantine(csv_lines(spark, lines)).collect()}
    assert quarantine == {4: "unbalanced_quote", 5: "field_count", 6: "bad_value", 7: "bad_value"}


def test_csv_keeps_values_unchanged(spark):
    row = csv_ingest.ingest_flight_csv(csv_lines(spark, [HEADER, EDGE_ROWS[0]])).first()
    assert row.OriginCityName == "Nashville, TN"
    assert row.Cancelled is True and row.Diverted is False
    assert row.FlightDate == dt.date(2021, 9, 1) and row.Month == 9
    assert row.DepTime is None and row.CRSDepTime == 900


def test_schema_inference_flags_a_spoiled_column(spark):
    lines = [HEADER, *EDGE_ROWS[:3], EDGE_ROWS[0].replace("2021-09-01", "2021-02-30")]
    inferred = {r.column_name: r.inferred_type for r in csv_ingest.infer_flight_csv_schema(csv_lines(spark, lines)).collect()}
    assert inferred["FlightDate"] == "string"
    assert inferred["Month"] == "int"
    assert inferred["Cancelled"] == "boolean"
    assert inferred["DepTime"] == "string"
    assert inferred["Distance"] == "double"
    assert inferred["CRSDepTime"] == "int"


def corrections(spark, rows):
    full = [
        (cid, dt.datetime(2021, 10, day, 12), dt.date(2021, 9, 1), "Alpha", 1, "AAA", c, d, dep, air, "note")
        for cid, day, c, d, dep, air in rows
    ]
    return spark.createDataFrame(full, CORRECTIONS_SCHEMA)


def test_latest_value_per_column(spark):
    # Revision 3 is newest but sets only DepTime; revision 2 is a redelivered copy.
    df = corrections(
        spark,
        [
            (1, 1, True, None, 100.0, 50.0),
            (2, 2, None, True, 200.0, None),
            (2, 2, None, True, 200.0, None),
            (3, 3, None, None, 300.0, None),
        ],
    )
    row = revisions.latest_flight_corrections(df).first()
    assert (row.Cancelled, row.Diverted, row.DepTime, row.AirTime, row.revisions) == (True, True, 300.0, 50.0, 3)


def test_apply_updates_matching_rows_only(spark):
    f = edge_flights(spark)
    df = corrections(spark, [(1, 1, False, None, 1234.0, None)])
    fixed = revisions.apply_flight_corrections(f, df)
    assert fixed.count() == f.count()
    hit = fixed.filter("FlightDate = DATE '2021-09-01' AND OriginCityName = 'Nashville, TN'").first()
    assert hit.Cancelled is False and hit.DepTime == 1234.0 and hit.AirTime is None
    again = revisions.apply_flight_corrections(fixed, df)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, fixed.collect()), key=repr)


def test_corrections_join_gives_the_same_rows_with_and_without_broadcast(spark):
    f = edge_flights(spark)
    df = corrections(spark, [(1, 1, False, None, 1234.0, None), (2, 2, None, True, None, 10.0)])
    results, threshold = [], spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for limit in (threshold, "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        results.append(sorted(map(tuple, revisions.apply_flight_corrections(f, df).collect()), key=repr))
        assert revisions.orphan_flight_corrections(f, df).count() == 0
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert results[0] == results[1]
