"""Every job runs on empty tables."""

from __future__ import annotations

import inspect

import pytest

from contrail import jobs
from contrail.__main__ import job_names
from contrail.sources import schemas
from contrail.streaming import correction_upsert

TABLES = {
    "flight_log": schemas.LINE_SCHEMA,
    "flight_csv_lines": schemas.LINE_SCHEMA,
    "flights": schemas.FLIGHTS_SCHEMA,
    "flight_corrections": schemas.CORRECTIONS_SCHEMA,
    "airlines": schemas.AIRLINES_SCHEMA,
    "airports": schemas.AIRPORTS_SCHEMA,
}
# These have a row for each answer or column, also without input.
ALWAYS_ROWS = {
    "approx_missing_departure_dates", "corrected_flight_summary_report", "diverted_flight_count", "flight_answers_report",
    "flight_summary_report", "flight_summary_report_from_csv", "infer_flight_csv_schema", "missing_departure_dates", "route_avg_airtime",
}


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", job_names())
def test_job_runs_on_empty_tables(spark, empty_folder, name):
    job = getattr(jobs, name)
    assert list(inspect.signature(job).parameters)[:2] == ["spark", "folder"]
    assert bool(job(spark, empty_folder).collect()) == (name in ALWAYS_ROWS)


def test_corrections_of_no_flights(spark, empty_folder, tmp_path):
    base, state = f"{tmp_path}/base", f"{tmp_path}/state"
    correction_upsert.write_base(spark.read.parquet(f"{empty_folder}/flights.parquet"), base)
    correction_upsert.maintain_corrected_flights(spark, base, f"{empty_folder}/flight_corrections.parquet", state, f"{tmp_path}/checkpoint")
    assert correction_upsert.read_corrected_flights(spark, state).count() == 0
