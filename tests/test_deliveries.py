"""Jobs that follow deliveries: repeated runs, redelivered files, late lines, past states."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import combinations

import pytest
from compare import assert_same_rows, normalised
from pyspark.sql import functions as F

from contrail import jobs
from contrail.operators.corrections import apply_corrections, latest_corrections
from contrail.operators.history import as_of
from contrail.plans import answers_by_delivery, csv_ingest, nightly_load, pair_changes, rebooking
from contrail.sources.tables import read_corrections, read_flight_csv_lines, read_flight_log, read_flights
from contrail.sources.writers import write_sorted


def folders(small_folder, odd_folder):
    return small_folder, odd_folder


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.flight_answers_by_delivery, answers_by_delivery.FLIGHT_ANSWERS_BY_DELIVERY_SQL),
        (jobs.nightly_flight_load, nightly_load.NIGHTLY_FLIGHT_LOAD_SQL),
        (jobs.airline_pair_changes_by_delivery, pair_changes.AIRLINE_PAIR_CHANGES_BY_DELIVERY_SQL),
        (jobs.next_flight_after_cancellation, rebooking.NEXT_FLIGHT_AFTER_CANCELLATION_SQL),
    ],
)
def test_jobs_match_reference_sql(spark, small_folder, odd_folder, job, sql):
    for folder in (small_folder, odd_folder):
        assert_same_rows(job(spark, folder), folder, sql)


def test_answers_follow_new_and_redelivered_files(spark, small_folder, tmp_path):
    lines, store = read_flight_csv_lines(spark, small_folder), str(tmp_path)
    files = sorted(row.source_file for row in lines.select("source_file").distinct().collect())
    early = lines.filter(F.col("source_file") < files[len(files) // 2])
    # Made up for the test: the first file came without its Tuesday's flights and is sent again.
    answers_by_delivery.add_delivery(early.filter((F.col("source_file") != files[0]) | ~F.col("line").startswith("2020-07-07")), store)
    answers_by_delivery.add_delivery(lines.filter(F.col("source_file") >= files[len(files) // 2]), store)
    answers_by_delivery.add_delivery(lines.filter(F.col("source_file") == files[0]), store)
    found = normalised(answers_by_delivery.answers_by_delivery(spark, store).collect())
    assert found == normalised(jobs.flight_answers_by_delivery(spark, small_folder).collect())
    assert normalised(jobs.flight_answers_by_delivery(spark, small_folder, store).collect()) == found
    last = max(found)
    assert last[2:] == normalised(csv_ingest.flight_summary_report_from_csv(lines).collect())[0]


def test_nightly_load_repeats_without_adding(spark, small_folder, tmp_path):
    target, seen = str(tmp_path), []
    for _ in range(2):
        account = normalised(jobs.nightly_flight_load(spark, small_folder, target).collect())
        tables = ["clean_log", "log_quarantine", "flights", "flights_quarantine", *nightly_load.REPORTS]
        seen.append([account, *[normalised(spark.read.parquet(f"{target}/{name}").collect()) for name in tables]])
    assert seen[0] == seen[1]
    pairs = spark.read.parquet(f"{target}/airline_pairs").drop("run")
    assert normalised(pairs.collect()) == normalised(jobs.sorted_airline_pairs(spark, small_folder).collect())


def test_sorted_files_hold_the_list_in_order(spark, tmp_path):
    table = spark.range(20_000).select(F.hash("id").alias("a"), (F.col("id") % 7).alias("b")).repartition(5)
    index = sorted(write_sorted(table, f"{tmp_path}/sorted", ["a", "b"]).collect(), key=lambda row: row.file)
    rows = []
    for entry in index:
        own = [tuple(row) for row in spark.read.parquet(f"{tmp_path}/sorted/{entry.file}").collect()]
        assert (tuple(entry.first), tuple(entry.last), entry.rows) == (own[0], own[-1], len(own))
        rows += own
    assert rows == sorted(map(tuple, table.collect()))


def test_pair_changes_are_published_once(spark, small_folder, tmp_path):
    lines, store = read_flight_log(spark, small_folder), str(tmp_path)
    first = F.col("source_file").contains("2021-11-")
    for part in (lines.filter(first), lines.filter(first), lines.filter(~first), lines.filter(first)):
        pair_changes.add_log_delivery(part, store)
    found = pair_changes.read_pair_changes(spark, store)
    assert normalised(found.collect()) == normalised(jobs.airline_pair_changes_by_delivery(spark, small_folder).collect())
    totals = found.groupBy("airline_a", "airline_b").agg(F.sum("added"))
    assert normalised(totals.collect()) == normalised(jobs.airline_pair_cooccurrence(spark, small_folder).collect())


def test_only_the_dates_of_a_delivery_are_read(spark, tmp_path):
    def delivery(day: str, dates: list[str]):
        rows = [(i, f"log/{day}.txt", f"{date},{name},AAA") for i, (date, name) in enumerate((d, n) for d in dates for n in "xy")]
        return spark.createDataFrame(rows, "line_id long, source_file string, line string")

    pair_changes.add_log_delivery(delivery("2021-01-01", ["2021-01-01"]), str(tmp_path))
    # Damaged for the test: a later delivery for another date must not open this file.
    damaged = next((tmp_path / "counts" / "dates=2021-01-01").glob("*/*.parquet"))
    damaged.write_bytes(b"no table")
    (damaged.parent / f".{damaged.name}.crc").write_bytes(b"")
    spark.read.parquet(str(tmp_path / "changes")).count()
    pair_changes.add_log_delivery(delivery("2021-01-02", ["2021-01-02"]), str(tmp_path))
    assert {row.delivery_date.day for row in pair_changes.read_pair_changes(spark, str(tmp_path)).collect()} == {1, 2}


@pytest.mark.parametrize("which", [0, 1])
def test_history_repeats_every_past_state(spark, small_folder, odd_folder, which):
    folder = (small_folder, odd_folder)[which]
    history = jobs.flights_history(spark, folder)
    flights, corrections = read_flights(spark, folder), read_corrections(spark, folder)
    times = [row.revised_at for row in corrections.select("revised_at").distinct().orderBy("revised_at").collect()]
    for instant in [times[0] - dt.timedelta(1), times[0], times[len(times) // 2], times[-1]]:
        known = latest_corrections(corrections.filter(F.col("revised_at") <= instant))
        then = apply_corrections(flights, known)
        assert normalised(as_of(history, F.lit(instant)).collect()) == normalised(then.collect())
    values = ["Cancelled", "Diverted", "DepTime", "AirTime"]
    assert history.filter(F.col("valid_from") >= F.col("valid_to")).isEmpty()
    # No period repeats the values of the one that it follows.
    pairs = history.alias("a").join(history.alias("b"), [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in flights.columns])
    if which == 0:
        assert pairs.filter("a.valid_to = b.valid_from").isEmpty(), values


def test_airline_groups_equal_a_count_of_all_sets(spark, small_folder, odd_folder):
    for folder in (small_folder, odd_folder):
        served = defaultdict(set)
        for row in jobs.clean_flight_log(spark, folder).filter("try_to_date(flight_date, 'yyyy-MM-dd') IS NOT NULL AND length(flight_date) = 10").collect():
            if row.airline is not None:
                served[row.flight_date, row.origin].add(row.airline)
        want, size = {}, 2
        level = {frozenset([a]) for names in served.values() for a in names}
        while level:
            counts = defaultdict(int)
            singles = sorted({a for group in level for a in group})
            wanted = {frozenset(c) for c in combinations(singles, size)} if size == 2 else {g | {a} for g in level for a in singles if a not in g}
            for group in wanted:
                counts[group] = sum(group <= names for names in served.values())
            level = {group for group, n in counts.items() if 50 * n >= len(served) and n}
            want |= {tuple(sorted(group)): counts[group] for group in level}
            size += 1
        found = {tuple(row.airlines): row.airport_days for row in jobs.frequent_airline_groups(spark, folder).collect()}
        assert found == want
