"""Streaming state survives replays: re-running a micro-batch after a failure changes nothing."""

from __future__ import annotations

import datetime as dt

import pytest

from contrail.operators.log_lines import parse_flight_lines
from contrail.plans import log_reports, revisions
from contrail.session import work_path
from contrail.sources.schemas import CORRECTIONS_SCHEMA, FLIGHTS_SCHEMA
from contrail.streaming import correction_upsert, daily_cancellations, daily_pairs, pair_counts


def lines_df(spark, lines, start=1):
    rows = [(start + i, "flight_log/2021-12-20.txt", line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, source_file string, line string")


# Made-up log lines in three micro-batches, one of them blank.
BATCHES = [
    ["2022-07-01,Kite,QAA", "2022-07-01,Lark,QAA", "2022-07-02,Moth,QBB"],
    ["2022-07-01,Lark,QAA", "2022-07-02,Newt,QBB", "", "2022-07-02,Newt,QBB"],
    ["2022-07-01,Kite,QAA", "2022-07-02,Moth,QBB", "2022-07-01,Moth,QAA"],
]


def test_pair_state_is_exact_and_replay_safe(spark):
    state = work_path(spark, "test_pair_state")
    start = 1
    for epoch, batch in enumerate(BATCHES):
        df = parse_flight_lines(lines_df(spark, batch, start))
        pair_counts.update_pair_state(df, epoch, state, snapshot_every=2)
        if epoch == 1:
            # The same batch again, as after a failure before its commit.
            pair_counts.update_pair_state(df, epoch, state, snapshot_every=2)
        start += len(batch)
    got = sorted(map(tuple, pair_counts.read_pair_counts(spark, state).collect()))
    everything = [line for batch in BATCHES for line in batch]
    want = sorted(map(tuple, log_reports.airline_pair_cooccurrence(lines_df(spark, everything)).collect()))
    assert got == want


def flight(date, airline, number, origin, cancelled=False, dep=900.0, air=60.0):
    return (date, date.month if date else None, airline, origin, "City, ST", "BBB", "Other, ST", cancelled, False, 900, dep, 0.0,
            1000.0, 0.0, air, 500.0, number, "T1")


def test_daily_totals_need_only_the_latest_snapshot(spark, tmp_path):
    d = dt.date
    landing, log, checkpoint = (f"{tmp_path}/{name}" for name in ("landing", "log", "checkpoint"))
    assert daily_cancellations.read_daily_cancellations(spark, log).count() == 0
    # A late row and a flight without a date or an airline; the query stops after every delivery.
    deliveries = [
        [flight(d(2021, 9, 1), "Alpha", 1, "AAA"), flight(d(2021, 9, 1), "Alpha", 2, "AAA", cancelled=True)],
        [flight(d(2021, 9, 2), "Beta", 1, "AAA", cancelled=None), flight(None, "Beta", 1, "AAA")],
        [flight(d(2021, 9, 1), "Alpha", 3, "AAA", cancelled=True)],
        [flight(d(2021, 9, 2), None, 1, "AAA")],
    ]
    for rows in deliveries:
        spark.createDataFrame(rows, FLIGHTS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        daily_cancellations.maintain_daily_cancellations(spark, landing, log, checkpoint, snapshot_every=2)
    want = {(d(2021, 9, 1), "Alpha", 3, 2), (d(2021, 9, 2), "Beta", 1, 0), (d(2021, 9, 2), None, 1, 0)}
    assert set(map(tuple, daily_cancellations.read_daily_cancellations(spark, log).collect())) == want
    # The snapshot after the last batch holds everything.
    snapshots = spark.read.parquet(f"{log}/snapshots")
    latest = snapshots.filter("epoch = 3").select("flight_date", "airline", "flights", "cancelled_flights")
    assert set(map(tuple, latest.collect())) == want


def test_correction_upsert_is_order_free_and_replay_safe(spark):
    d = dt.date
    flights = spark.createDataFrame(
        [flight(d(2021, 9, 1), "Alpha", 1, "AAA"), flight(d(2021, 9, 1), "Alpha", 1, "AAA"),
         flight(d(2021, 10, 5), "Beta", 2, "BBB"), flight(None, "Gamma", 3, "CCC")],
        FLIGHTS_SCHEMA,
    )

    def rev(cid, day, date, airline, number, origin, cancelled=None, dep=None):
        return (cid, dt.datetime(2021, 11, day, 8), date, airline, number, origin, cancelled, None, dep, None, "note")

    later = [rev(3, 3, d(2021, 9, 1), "Alpha", 1, "AAA", dep=999.0), rev(4, 4, d(2021, 10, 5), "Beta", 2, "BBB", cancelled=True)]
    earlier = [rev(1, 1, d(2021, 9, 1), "Alpha", 1, "AAA", cancelled=True, dep=111.0), rev(3, 3, d(2021, 9, 1), "Alpha", 1, "AAA", dep=999.0)]
    root = work_path(spark, "test_upsert")
    base, revs, current = f"{root}/base", f"{root}/state/revisions", f"{root}/state/current"
    correction_upsert.write_base(flights, base)
    correction_upsert.write_partitioned(spark.read.parquet(base), current, correction_upsert.MONTH)
    # The newer revisions arrive first; revision 3 is delivered twice; batch 1 is replayed.
    for epoch, rows in enumerate([later, earlier, earlier]):
        batch = spark.createDataFrame(rows, CORRECTIONS_SCHEMA)
        correction_upsert.upsert_batch(batch, min(epoch, 1), base, revs, current, snapshot_every=1)
    got = sorted(map(tuple, correction_upsert.read_corrected_flights(spark, f"{root}/state").collect()), key=repr)
    all_rows = spark.createDataFrame(later + earlier, CORRECTIONS_SCHEMA)
    want = sorted(map(tuple, revisions.apply_flight_corrections(flights, all_rows).collect()), key=repr)
    assert got == want
    alpha = [r for r in got if r[2] == "Alpha"]
    assert all(r[7] is True and r[10] == 999.0 for r in alpha)


def test_an_interrupted_first_copy_is_made_again(spark):
    d = dt.date
    rows = [flight(d(2021, 9, 1), "Alpha", 1, "AAA"), flight(d(2021, 10, 5), "Beta", 2, "BBB")]
    root = work_path(spark, "test_first_copy")
    correction_upsert.write_base(spark.createDataFrame(rows, FLIGHTS_SCHEMA), f"{root}/base")
    # One of two months was copied before the stop.
    part = spark.read.parquet(f"{root}/base").filter("flight_month = 9")
    correction_upsert.write_partitioned(part, f"{root}/state/current", correction_upsert.MONTH)
    for _ in range(2):
        correction_upsert.start_current(spark, f"{root}/base", f"{root}/state")
        assert correction_upsert.read_corrected_flights(spark, f"{root}/state").count() == 2


def test_state_before_the_first_batch_is_empty(spark):
    state = work_path(spark, "test_empty_state")
    assert pair_counts.read_pair_counts(spark, state).count() == 0
    assert daily_pairs.read_daily_pairs(spark, state).count() == 0


def test_state_that_cannot_be_read_is_an_error(spark):
    state = work_path(spark, "test_damaged_state")
    # Deliberately not a Parquet file, made up for the test.
    spark.createDataFrame([("text",)], "value string").write.text(f"{state}/pair_deltas/deltas/epoch=0")
    with pytest.raises(Exception):
        pair_counts.read_pair_counts(spark, state).collect()


def test_daily_pairs_count_every_on_time_line(spark):
    """A delivery day spread over three batches, and one line dated years ahead."""
    # Made-up deliveries: (file date, lines).
    deliveries = [
        ("2022-01-08", ["2022-01-01,Kite,QAA", "2031-05-05,Kite,QAA"]),
        ("2022-01-08", ["2022-01-08,Kite,QAA", "2022-01-08,Lark,QAA"]),
        ("2022-01-08", ["2022-01-01,Lark,QAA"]),
        ("2022-01-09", ["2022-01-01,Moth,QAA"]),
        ("2022-01-20", ["2022-01-20,Moth,QAA"]),
    ]
    state, everything = work_path(spark, "test_daily_pairs"), []
    for epoch, (day, lines) in enumerate(deliveries):
        rows = [(10 * epoch + i, f"flight_log/part{epoch}/{day}.txt", line) for i, line in enumerate(lines)]
        everything += rows
        batch = spark.createDataFrame(rows, "line_id long, source_file string, line string")
        daily_pairs.add_on_time_lines(batch, epoch, state, snapshot_every=2)
        if epoch == 2:
            assert daily_pairs.read_daily_pairs(spark, state).count() == 0
    got = sorted(map(tuple, daily_pairs.read_daily_pairs(spark, state).collect()))
    log = spark.createDataFrame(everything, "line_id long, source_file string, line string")
    assert got == sorted(map(tuple, log_reports.daily_pair_counts_with_lateness(log).collect()))
    assert got == [(dt.date(2022, 1, 1), "Kite", "Lark", 1), (dt.date(2022, 1, 8), "Kite", "Lark", 1)]
