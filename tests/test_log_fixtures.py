"""Pair co-occurrence and log parsing on small hand-built logs with known answers."""

from __future__ import annotations

import pytest

from contrail.operators.cooccurrence import (
    count_group_items,
    filter_shared_groups,
    weighted_group_pairs,
    weighted_group_pairs_in_blocks,
)
from contrail.plans import log_reports


def lines_df(spark, lines, source_file="flight_log/2021-12-20.txt"):
    rows = [(i + 1, source_file, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, source_file string, line string")


def pairs(df):
    return sorted(tuple(r) for r in df.collect())


# Made up for the test: one airport-day where one airline has more lines than the other.
REPEATED = ["2022-05-01,Wren,QDD"] * 3 + ["2022-05-01,Vole,QDD"] * 7 + ["2022-05-02,Vole,QEE"]

# Made up for the test: groups of one, two and three airlines, one with an impossible date.
MIXED = [
    "2022-03-04,Moth,QAA",
    "2022-03-04,Kite,QAA",
    "2022-03-05,Lark,QBB",
    "2022-03-04,Moth,QAA",
    "2022-03-04,Lark,QAA",
    "2022-03-05,Newt,QBB",
    "2022-03-04,Kite,QAA",
    "2022-03-05,Lark,QBB",
    "2022-03-05,Kite,QAA",
    "2022-02-30,Newt,QBB",
    "2022-03-05,Newt,QBB",
    "2022-03-05,Newt,QBB",
    "2022-03-06,Newt,QCC",
    "2022-03-06,Kite,QCC",
    "2022-03-06,Newt,QCC",
]

# Made up for the test: the same pair in both orientations on different days.
MIRRORED = [
    "2021-01-01,Beta,XXX",
    "2021-01-01,Alpha,XXX",
    "2021-01-01,Alpha,XXX",
    "2021-01-02,Alpha,XXX",
    "2021-01-02,Alpha,XXX",
    "2021-01-02,Beta,XXX",
    "2021-01-02,Beta,XXX",
    "2021-01-02,Beta,XXX",
    "2021-01-02,Gamma,YYY",
    "2021-01-02,Gamma,YYY",
]


def test_weight_is_the_smaller_count(spark):
    df = lines_df(spark, REPEATED)
    assert pairs(log_reports.airline_pair_cooccurrence(df)) == [("Vole", "Wren", 3)]
    assert pairs(log_reports.airline_pair_cooccurrence_first_seen(df)) == [("Wren", "Vole", 3)]


def test_mixed_groups(spark):
    df = lines_df(spark, MIXED)
    assert pairs(log_reports.airline_pair_cooccurrence(df)) == [
        ("Kite", "Lark", 1),
        ("Kite", "Moth", 2),
        ("Kite", "Newt", 1),
        ("Lark", "Moth", 1),
        ("Lark", "Newt", 2),
    ]
    assert pairs(log_reports.airline_pair_cooccurrence_first_seen(df)) == [
        ("Kite", "Lark", 1),
        ("Lark", "Newt", 2),
        ("Moth", "Kite", 2),
        ("Moth", "Lark", 1),
        ("Newt", "Kite", 1),
    ]
    parsed = log_reports.parsed_log(df)
    counts = count_group_items(parsed, ["flight_date", "origin"], "airline")
    assert log_reports.airport_day_airlines(df).count() == 5
    assert counts.count() == 9
    assert filter_shared_groups(counts, ["flight_date", "origin"], "airline").count() == 3
    assert weighted_group_pairs(counts, ["flight_date", "origin"], "airline").count() == 5


def test_pairs_in_blocks_equal_pairs_from_one_array(spark):
    # One large group, one without a key, one with a single item and one with two.
    rows = [("hub", f"item {i}", 1 + i % 7) for i in range(300)]
    rows += [(None, f"item {i}", 1 + i % 3) for i in range(40)]
    rows += [("quiet", "item 1", 5), ("small", "item 1", 5), ("small", "item 2", 2)]
    counts = spark.createDataFrame(rows, "place string, airline string, n long")
    want = sorted(weighted_group_pairs(counts, ["place"], "airline").collect(), key=str)
    assert len(want) == 300 * 299 // 2 + 40 * 39 // 2 + 1
    for block_items in (1000, 16):
        got = weighted_group_pairs_in_blocks(counts, ["place"], "airline", block_items=block_items)
        assert sorted(got.collect(), key=str) == want


def test_mirrored_orientation_splits_the_total(spark):
    df = lines_df(spark, MIRRORED)
    assert pairs(log_reports.airline_pair_cooccurrence(df)) == [("Alpha", "Beta", 3)]
    assert pairs(log_reports.airline_pair_cooccurrence_first_seen(df)) == [("Alpha", "Beta", 2), ("Beta", "Alpha", 1)]


def test_result_ignores_line_order_and_partitioning(spark):
    df = lines_df(spark, MIXED)
    shuffled = df.orderBy("line").repartition(7)
    assert pairs(log_reports.airline_pair_cooccurrence(shuffled)) == pairs(log_reports.airline_pair_cooccurrence(df))


def test_doubling_the_log_doubles_every_count(spark):
    once = pairs(log_reports.airline_pair_cooccurrence(lines_df(spark, MIXED)))
    twice = pairs(log_reports.airline_pair_cooccurrence(lines_df(spark, MIXED + MIXED)))
    assert twice == [(a, b, 2 * n) for a, b, n in once]


def test_single_airline_group_changes_nothing(spark):
    base = pairs(log_reports.airline_pair_cooccurrence(lines_df(spark, MIXED)))
    more = pairs(log_reports.airline_pair_cooccurrence(lines_df(spark, MIXED + ["2021-05-05,Solo,ZZZ"] * 3)))
    assert more == base


def test_airport_day_airlines_keeps_repeats_sorted(spark):
    rows = {(r.flight_date, r.origin): (r.airlines, r.n_lines) for r in log_reports.airport_day_airlines(lines_df(spark, MIXED)).collect()}
    assert rows[("2022-03-04", "QAA")] == (["Kite", "Kite", "Lark", "Moth", "Moth"], 5)


# Deliberately damaged lines, made up for the test: header, empty origin, short,
# blank, extra field, quoted comma, empty date, trailing carriage return.
DIRTY = [
    "2021-01-01,Alpha,XXX",
    "FlightDate,Airline,Origin",
    "2021-01-01,Alpha,",
    "2021-01-01,Alpha",
    "",
    "2021-01-01,Alpha,XXX,extra",
    '2021-01-01,"Beta, Inc.",XXX',
    ",Alpha,XXX",
    "2021-01-01,Alpha,XXX\r",
]


def test_positional_reading(spark):
    got = {r.line_id: (r.flight_date, r.airline, r.origin) for r in log_reports.parse_flight_log(lines_df(spark, DIRTY)).collect()}
    assert got == {
        1: ("2021-01-01", "Alpha", "XXX"),
        2: ("FlightDate", "Airline", "Origin"),
        3: ("2021-01-01", "Alpha", ""),
        6: ("2021-01-01", "Alpha", "XXX"),
        7: ("2021-01-01", '"Beta', ' Inc."'),
        8: ("", "Alpha", "XXX"),
        9: ("2021-01-01", "Alpha", "XXX"),
    }
    short = {r.line_id: r.n_fields for r in log_reports.flight_log_short_lines(lines_df(spark, DIRTY)).collect()}
    assert short == {4: 2, 5: 1}


def test_clean_reading(spark):
    got = {r.line_id: (r.flight_date, r.airline, r.origin) for r in log_reports.clean_log(lines_df(spark, DIRTY)).collect()}
    assert got == {
        1: ("2021-01-01", "Alpha", "XXX"),
        6: ("2021-01-01", "Alpha", "XXX"),
        7: ("2021-01-01", "Beta, Inc.", "XXX"),
        8: (None, "Alpha", "XXX"),
        9: ("2021-01-01", "Alpha", "XXX"),
    }


def test_strict_parse_fails_on_short_lines(spark):
    from contrail.operators.log_lines import parse_flight_lines

    with pytest.raises(Exception, match="fewer than three fields"):
        parse_flight_lines(lines_df(spark, DIRTY), on_short="error").collect()


def test_bad_dates_and_lateness(spark):
    # Made-up lines with damaged dates.
    lines = [
        "2021-12-18,Alpha,XXX",
        "2021-12-20,Alpha,XXX",
        "2021-12-32,Alpha,XXX",
        "2021/12/18,Alpha,XXX",
        " 2021-12-18,Alpha,XXX",
        ",Alpha,XXX",
        "2021-02-29,Alpha,XXX",
    ]
    df = lines_df(spark, lines, source_file="flight_log/p000/2021-12-20.txt")
    bad = {r.line_id: r.flight_date for r in log_reports.flight_log_bad_dates(df).collect()}
    assert bad == {3: "2021-12-32", 4: "2021/12/18", 5: " 2021-12-18", 6: None, 7: "2021-02-29"}
    late = {r.line_id: r.days_late for r in log_reports.late_log_lines(df).collect()}
    assert late == {1: 2}


def test_ranked_and_first_ten(spark):
    df = lines_df(spark, MIXED)
    ranked = [tuple(r) for r in log_reports.airline_pairs_ranked_by_count(df).orderBy("pair_rank").collect()]
    assert ranked == [
        (1, "Kite", "Moth", 2),
        (2, "Lark", "Newt", 2),
        (3, "Kite", "Lark", 1),
        (4, "Kite", "Newt", 1),
        (5, "Lark", "Moth", 1),
    ]
    first = [tuple(r) for r in log_reports.first_ten_airline_pairs(df, n=2).orderBy("list_position").collect()]
    assert first == [(1, "Kite", "Lark", 1), (2, "Kite", "Moth", 2)]
    whole = [tuple(r) for r in log_reports.sorted_airline_pairs(df).orderBy("list_position").collect()]
    assert whole[:2] == first
    assert whole[2:] == [(3, "Kite", "Newt", 1), (4, "Lark", "Moth", 1), (5, "Lark", "Newt", 2)]


def test_a_very_long_quoted_field_is_read(spark):
    name = "x," + "y" * 1_000_000
    doubled = 'a""' * 100_000
    df = lines_df(spark, [f'2022-03-04,"{name}",QAA', f'2022-03-04,"{doubled}",QAA'])
    read = [r.airline for r in log_reports.clean_log(df).orderBy("line_id").collect()]
    assert read == [name, 'a"' * 100_000]
