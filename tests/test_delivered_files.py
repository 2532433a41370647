"""Jobs on folders of delivered text and CSV files give what they give on the stored tables."""

from __future__ import annotations

import os

import pytest

from contrail import jobs
from contrail.sources import FLIGHTS_SCHEMA, scan_csv
from contrail.sources.tables import read_flight_csv_lines, read_flight_log
from contrail.streaming.log_ingest import ingest_log_files, read_ingested_log
from contrail.streaming.pair_counts import maintain_pair_counts, read_pair_counts


@pytest.fixture(scope="module")
def delivered(spark, small_folder, tmp_path_factory):
    """The lines of the stored tables as files."""
    root = tmp_path_factory.mktemp("delivered")
    for lines in (read_flight_log(spark, small_folder), read_flight_csv_lines(spark, small_folder)):
        for name, own in lines.toPandas().sort_values("line_id").groupby("source_file"):
            (root / name).parent.mkdir(parents=True, exist_ok=True)
            (root / name).write_text("".join(f"{line}\n" for line in own["line"]), newline="")
    return str(root)


def rows(df, *columns):
    return sorted(map(tuple, df.select(*(columns or df.columns)).collect()), key=repr)


def test_lines_are_numbered_by_file_and_place(spark, delivered, small_folder):
    for read in (read_flight_log, read_flight_csv_lines):
        stored = read(spark, small_folder).toPandas().sort_values(["source_file", "line_id"])
        # Small splits, so that files are cut.
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        found = read(spark, delivered).toPandas().sort_values("line_id")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert found["line_id"].tolist() == list(range(1, len(stored) + 1))
        assert found["source_file"].tolist() == stored["source_file"].tolist()
        assert found["line"].tolist() == stored["line"].str.removesuffix("\r").tolist()


@pytest.mark.parametrize(
    "job",
    [
        jobs.airline_pair_cooccurrence,
        jobs.airline_pair_cooccurrence_first_seen,
        jobs.flight_log_file_stats,
        jobs.flight_summary_report_from_csv,
        jobs.flight_answers_report,
    ],
)
def test_reports_equal_those_on_stored_lines(spark, delivered, small_folder, job):
    assert rows(job(spark, delivered)) == rows(job(spark, small_folder))


def test_flight_answers_run_on_csv_files(spark, delivered, small_folder):
    assert rows(jobs.flight_summary_report(spark, delivered)) == rows(jobs.flight_summary_report_from_csv(spark, small_folder))
    quarantine = ["source_file", "reason"]
    assert rows(jobs.flight_csv_quarantine(spark, delivered), *quarantine) == rows(jobs.flight_csv_quarantine(spark, small_folder), *quarantine)


def test_columns_follow_each_files_header(spark, tmp_path):
    # Made up for the test: another order, an extra and a missing column, doubled quotes, damaged lines.
    names = FLIGHTS_SCHEMA.names
    values = dict.fromkeys(names, "") | {"FlightDate": "2021-09-03", "Month": "9", "Airline": '"x""y, z"', "Cancelled": "True", "Distance": '"12.5"'}
    usual = ",".join(values.values())
    moved = [*reversed(names[:-1]), "Extra"]
    other = ",".join({**values, "Extra": "?"}[name] for name in moved)
    (tmp_path / "a.csv").write_text("\n".join([",".join(names), usual, usual + ",", ",".join(names), usual.replace("09-03", "02-30"), ""]))
    (tmp_path / "b.csv").write_text("\n".join([",".join(moved), other, "", other.replace("?", '"?'), other + ",1", other.replace("9", "x")]))
    found = scan_csv(spark, str(tmp_path), FLIGHTS_SCHEMA).toPandas()
    good = found[found["rejected"].isna()]
    assert good["Airline"].tolist() == ['x"y, z'] * 2 and good["Distance"].tolist() == [12.5] * 2 and good["Month"].tolist() == [9, 9]
    assert sorted(found["rejected"].dropna()) == ["bad_value", "bad_value", "field_count", "field_count", "unbalanced_quote"]
    assert scan_csv(spark, os.fspath(tmp_path / "a.csv")).first().Airline == 'x"y, z'


def test_streams_read_delivered_text(spark, delivered, small_folder, tmp_path):
    landing = f"{delivered}/flight_log/*"
    ingest_log_files(spark, landing, f"{tmp_path}/log", f"{tmp_path}/log.ckpt", 40, text_files=True)
    columns = ["flight_date", "airline", "origin"]
    assert rows(read_ingested_log(spark, f"{tmp_path}/log"), *columns) == rows(jobs.clean_flight_log(spark, small_folder), *columns)
    maintain_pair_counts(spark, landing, f"{tmp_path}/pairs", f"{tmp_path}/pairs.ckpt", 40, text_files=True)
    assert rows(read_pair_counts(spark, f"{tmp_path}/pairs")) == rows(jobs.airline_pair_cooccurrence(spark, small_folder))
