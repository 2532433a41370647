"""Every report with a reference query: Spark and DuckDB agree on the stored tables.

Runs on the smallest scale and on the odd tables (NULLs, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from contrail import jobs
from contrail.plans import (
    batch_jobs,
    connections,
    csv_ingest,
    fleet,
    flight_reports,
    flights_store,
    log_reports,
    network,
    reconciliation,
    reference_checks,
    revisions,
)


def _cases():
    modules = (
        log_reports, flight_reports, reference_checks, revisions, csv_ingest, batch_jobs, network, reconciliation,
        connections, fleet,
    )
    for module in modules:
        for name in sorted(dir(module)):
            if name.endswith("_SQL") and not name.startswith("_"):
                query = name[: -len("_SQL")].lower()
                yield pytest.param(getattr(jobs, query), getattr(module, name), id=query)
    yield pytest.param(jobs.refresh_flights_store, flights_store.REFRESH_FLIGHTS_STORE_SQL, id="refresh_flights_store")


CASES = list(_cases())


@pytest.mark.parametrize("job, sql", CASES)
def test_matches_reference_small(spark, small_folder, job, sql):
    assert_same_rows(job(spark, small_folder), small_folder, sql)


@pytest.mark.parametrize("job, sql", CASES)
def test_matches_reference_odd(spark, odd_folder, job, sql):
    assert_same_rows(job(spark, odd_folder), odd_folder, sql)
