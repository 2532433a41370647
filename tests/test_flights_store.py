"""The stored flights table: any split into runs gives the same table."""

from __future__ import annotations

from compare import normalised
from contrail import jobs
from contrail.plans import flights_store
from contrail.session import work_path
from contrail.sources.tables import read_corrections, read_flight_csv_lines, read_flights


def test_runs_in_any_split_give_the_same_table(spark, small_folder):
    lines, corrections = read_flight_csv_lines(spark, small_folder), read_corrections(spark, small_folder)
    flights = read_flights(spark, small_folder)
    store = work_path(spark, "test_store")
    flights_store.start_flights_store(store, flights)
    flights_store.start_flights_store(store, flights)
    first = lines.agg({"source_file": "min"}).first()[0]
    # Half of the corrections come before the flights they correct, and come again later.
    assert flights_store.refresh_flights_store(store, lines.filter("false"), corrections.filter("correction_id % 2 = 0")) == 0
    assert flights_store.refresh_flights_store(store, lines.filter(lines.source_file == first), corrections.filter("false")) == 1
    files = lines.select("source_file").distinct().count()
    assert flights_store.refresh_flights_store(store, lines, corrections) == files - 1
    assert flights_store.refresh_flights_store(store, lines, corrections) == 0
    stepwise = normalised(flights_store.read_flights_store(spark, store).collect())
    assert stepwise == normalised(jobs.refresh_flights_store(spark, small_folder).collect())
    kept = spark.read.parquet(f"{store}/corrections")
    assert kept.count() == kept.join(corrections, "correction_id", "left_semi").count() <= corrections.count()
