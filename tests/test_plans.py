"""Physical plans: pushdown, pruning, bounded top-k, no Python evaluation, no Cartesian products."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from contrail import jobs
from contrail.operators.corrections import split_by_named_keys
from contrail.operators.log_lines import count_flight_lines
from contrail.plans import csv_ingest
from contrail.session import work_path


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


JVM_ONLY = [
    "airline_pair_cooccurrence",
    "airline_pair_cooccurrence_first_seen",
    "airline_pairs_ranked_by_count",
    "clean_flight_log",
    "ingest_flight_csv",
    "flight_summary_report",
    "apply_flight_corrections",
    "latest_flight_corrections",
    "unknown_flight_references",
    "city_name_variants",
]


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_and_no_cartesian_product(spark, small_folder, name):
    text = plan_text(getattr(jobs, name)(spark, small_folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, node


def test_top_k_is_bounded_per_task(spark, small_folder):
    for name in ("first_ten_airline_pairs", "busiest_routes", "top_cancellation_airport_days", "most_cancelled_airline"):
        assert "TakeOrderedAndProject" in plan_text(getattr(jobs, name)(spark, small_folder)), name


def test_filters_and_columns_reach_the_scan(spark, small_folder):
    text = plan_text(jobs.most_cancelled_airline(spark, small_folder))
    assert "EqualTo(Month,9)" in text and "EqualTo(Cancelled,true)" in text
    assert "ReadSchema: struct<Month:int,Airline:string,Cancelled:boolean>" in text
    route = plan_text(jobs.route_avg_airtime(spark, small_folder))
    assert "EqualTo(OriginCityName,Nashville, TN)" in route


def test_summary_reads_the_table_once(spark, small_folder):
    text = plan_text(jobs.flight_summary_report(spark, small_folder))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M)) == 1


def test_pairs_count_before_pairing(spark, small_folder):
    text = plan_text(jobs.airline_pair_cooccurrence(spark, small_folder))
    assert "partial_count" in text
    assert "partial_sum" in text


def test_dates_of_log_lines_are_read_after_counting(spark, small_folder):
    text = plan_text(jobs.daily_pair_counts_with_lateness(spark, small_folder))
    assert text.index("partial_count") < text.index("yyyy-MM-dd")


def test_rows_that_no_correction_names_are_not_shuffled(spark):
    rows = spark.range(5000).selectExpr("if(id % 7 = 0, NULL, id) AS a", "string(id % 3) AS b", "id")
    named = spark.range(0, 5000, 50).selectExpr("id AS a", "string(id % 3) AS b")
    revised, others = split_by_named_keys(rows, named, ["a", "b"])
    assert "hashpartitioning" not in plan_text(others) + plan_text(revised)
    assert sorted(r.id for r in revised.unionAll(others).collect()) == list(range(5000))
    assert others.join(named, ["a", "b"]).count() == 0
    assert revised.join(named, ["a", "b"]).count() == rows.join(named, ["a", "b"]).count() > 0
    assert revised.count() < 200


def test_new_csv_lines_are_dealt_to_all_tasks_before_the_parse(spark, small_folder, monkeypatch):
    loaded = []
    monkeypatch.setattr(csv_ingest, "write_ingest", lambda lines, table, quarantine: loaded.append(lines))
    lines = jobs.read_flight_csv_lines(spark, small_folder)
    assert csv_ingest.ingest_new_csv_files(lines, *csv_ingest.incremental_paths(work_path(spark, "test_dealt")), max_files=2) == 2
    text = plan_text(loaded[0])
    assert "REBALANCE_PARTITIONS_BY_COL" in text and "GreaterThanOrEqual(source_file," in text
    first = sorted(r.source_file for r in lines.select("source_file").distinct().collect())[:2]
    assert loaded[0].count() == lines.filter(lines.source_file.isin(first)).count()


def test_equal_log_lines_are_counted_before_they_are_split(spark):
    # Made-up lines: repeated, with and without a carriage return, and too short.
    lines = ["2022-07-01,Kite,QAA"] * 3 + ["2022-07-01,Kite,QAA\r", "2022-07-01,,QAA", "2022-07-01,Kite", ""]
    counts = count_flight_lines(spark.createDataFrame([(line,) for line in lines], "line string"))
    found = {(r.flight_date, r.origin, r.airline): r.n for r in counts.collect()}
    assert found == {("2022-07-01", "QAA", "Kite"): 4, ("2022-07-01", "QAA", ""): 1}
    tree = plan_text(counts).split("\n\n")[0]
    assert tree.index("Generate") < tree.rindex("Aggregate")
