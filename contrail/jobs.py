"""Runnable jobs: each takes a session and the folder holding the stored tables.

These are the named entry points a scheduler (or ``python -m contrail``)
calls. Each one reads the tables it needs from ``folder`` and returns the
result as a lazy DataFrame; jobs that write side tables put them under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators.history import row_history
from contrail.plans import (
    airline_groups,
    answers_by_delivery,
    batch_jobs,
    connections,
    csv_ingest,
    fleet,
    flight_reports,
    flights_store,
    log_reports,
    network,
    nightly_load,
    pair_changes,
    rebooking,
    reconciliation,
    reference_checks,
    revisions,
)
from contrail.session import work_path
from contrail.sources.tables import (
    read_airlines,
    read_airports,
    read_corrections,
    read_flight_csv_lines,
    read_flight_log,
    read_flights,
)
from contrail.sources.writers import stored, write_sorted

# --- the flight log ---------------------------------------------------------


def airline_pair_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return log_reports.airline_pair_cooccurrence(read_flight_log(spark, folder))


def airline_pair_cooccurrence_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    return log_reports.airline_pair_cooccurrence_first_seen(read_flight_log(spark, folder))


def airline_pair_cooccurrence_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    return log_reports.airline_pair_cooccurrence_by_origin(read_flight_log(spark, folder))


def hub_airport_day_load(spark: SparkSession, folder: str) -> DataFrame:
    return log_reports.hub_airport_day_load(read_flight_log(spark, folder))


def first_ten_airline_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return log_reports.first_ten_airline_pairs(read_flight_log(spark, folder))


def airline_pairs_ranked_by_count(spark: SparkSession, folder: str) -> DataFrame:
    return log_reports.airline_pairs_ranked_by_count(read_flight_log(spark, folder))


def airport_day_airlines(spark: SparkSession, folder: str) -> DataFrame:
    return log_reports.airport_day_airlines(read_flight_log(spark, folder))


def airport_day_airline_counts(spark: SparkSession, folder: str) -> DataFrame:
    return log_reports.airport_day_airline_counts(read_flight_log(spark, folder))


def shared_airport_days(spark: SparkSession, folder: str) -> DataFrame:
    return log_reports.shared_airport_days(read_flight_log(spark, folder))


def airport_day_airline_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return log_reports.airport_day_airline_pairs(read_flight_log(spark, folder))


def parse_flight_log(spark: SparkSession, folder: str) -> DataFrame:
    return log_reports.parse_flight_log(read_flight_log(spark, folder))


def flight_log_short_lines(spark: SparkSession, folder: str) -> DataFrame:
    return log_reports.flight_log_short_lines(read_flight_log(spark, folder))


def clean_flight_log(spark: SparkSession, folder: str) -> DataFrame:
    return log_reports.clean_log(read_flight_log(spark, folder))


def flight_log_bad_dates(spark: SparkSession, folder: str) -> DataFrame:
    return log_reports.flight_log_bad_dates(read_flight_log(spark, folder))


def airline_pairs_from_clean_log(spark: SparkSession, folder: str) -> DataFrame:
    return log_reports.airline_pairs_from_clean_log(read_flight_log(spark, folder))


def late_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return log_reports.late_log_lines(read_flight_log(spark, folder))


def flight_log_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    return log_reports.flight_log_file_stats(read_flight_log(spark, folder))


def approx_top_airline_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return batch_jobs.approx_top_airline_pairs(read_flight_log(spark, folder))


# --- the flights table ------------------------------------------------------


def most_cancelled_airline(spark: SparkSession, folder: str) -> DataFrame:
    return flight_reports.most_cancelled_airline(read_flights(spark, folder))


def most_cancelled_airline_in_year(spark: SparkSession, folder: str) -> DataFrame:
    return flight_reports.most_cancelled_airline(read_flights(spark, folder), year=2021)


def diverted_flight_count(spark: SparkSession, folder: str) -> DataFrame:
    return flight_reports.diverted_flight_count(read_flights(spark, folder))


def route_avg_airtime(spark: SparkSession, folder: str) -> DataFrame:
    return flight_reports.route_avg_airtime(read_flights(spark, folder))


def missing_departure_dates(spark: SparkSession, folder: str) -> DataFrame:
    return flight_reports.missing_departure_dates(read_flights(spark, folder))


def flight_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    return flight_reports.flight_summary_report(read_flights(spark, folder))


def approx_missing_departure_dates(spark: SparkSession, folder: str) -> DataFrame:
    return flight_reports.approx_missing_departure_dates(read_flights(spark, folder))


def approx_distinct_routes_per_airline(spark: SparkSession, folder: str) -> DataFrame:
    return flight_reports.approx_distinct_routes_per_airline(read_flights(spark, folder))


def approx_airtime_quantiles_by_route(spark: SparkSession, folder: str) -> DataFrame:
    return flight_reports.approx_airtime_quantiles_by_route(read_flights(spark, folder))


def route_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return flight_reports.route_delay_percentiles(read_flights(spark, folder))


def monthly_airline_cancellation_rate(spark: SparkSession, folder: str) -> DataFrame:
    return flight_reports.monthly_airline_cancellation_rate(read_flights(spark, folder))


def diverted_flights_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return flight_reports.diverted_flights_by_date(read_flights(spark, folder))


def missing_departure_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return flight_reports.missing_departure_by_date(read_flights(spark, folder))


def route_airtime_stats(spark: SparkSession, folder: str) -> DataFrame:
    return flight_reports.route_airtime_stats(read_flights(spark, folder))


def airport_route_airtime(spark: SparkSession, folder: str) -> DataFrame:
    return flight_reports.airport_route_airtime(read_flights(spark, folder))


def airline_on_time_rate(spark: SparkSession, folder: str) -> DataFrame:
    return flight_reports.airline_on_time_rate(read_flights(spark, folder))


def top_cancellation_airport_days(spark: SparkSession, folder: str) -> DataFrame:
    return flight_reports.top_cancellation_airport_days(read_flights(spark, folder))


def airline_market_share_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    return flight_reports.airline_market_share_by_origin(read_flights(spark, folder))


def repeated_flight_rows(spark: SparkSession, folder: str) -> DataFrame:
    return flight_reports.repeated_flight_rows(read_flights(spark, folder))


def city_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return flight_reports.city_name_variants(read_flights(spark, folder))


def departure_delay_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return flight_reports.departure_delay_by_hour(read_flights(spark, folder))


def tail_utilization(spark: SparkSession, folder: str) -> DataFrame:
    return flight_reports.tail_utilization(read_flights(spark, folder))


def aircraft_swap_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.aircraft_swap_candidates(read_flights(spark, folder))


def busiest_routes(spark: SparkSession, folder: str) -> DataFrame:
    return flight_reports.busiest_routes(read_flights(spark, folder))


def airline_pair_cooccurrence_flights(spark: SparkSession, folder: str) -> DataFrame:
    return flight_reports.airline_pair_cooccurrence_flights(read_flights(spark, folder))


def monthly_airline_pair_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return flight_reports.monthly_airline_pair_cooccurrence(read_flights(spark, folder))


def unknown_flight_references(spark: SparkSession, folder: str) -> DataFrame:
    return reference_checks.unknown_flight_references(
        read_flights(spark, folder), read_airlines(spark, folder), read_airports(spark, folder)
    )


def flights_with_reference_ids(spark: SparkSession, folder: str) -> DataFrame:
    return reference_checks.flights_with_reference_ids(
        read_flights(spark, folder), read_airlines(spark, folder), read_airports(spark, folder)
    )


def airport_route_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return network.airport_route_pagerank(read_flights(spark, folder))


def airport_hops_from_chicago(spark: SparkSession, folder: str) -> DataFrame:
    return network.airport_hops_from_city(read_flights(spark, folder), "Chicago, IL")


def cancellation_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    return batch_jobs.cancellation_risk_model(read_flights(spark, folder))


def write_flights_partitioned(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes the flights by year and month to ``out``; a second run replaces its partitions."""
    return batch_jobs.write_flights_partitioned(read_flights(spark, folder), out or work_path(spark, "flights_by_month"))


# --- corrections ------------------------------------------------------------


def latest_flight_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return revisions.latest_flight_corrections(read_corrections(spark, folder))


def apply_flight_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return revisions.apply_flight_corrections(read_flights(spark, folder), read_corrections(spark, folder))


def orphan_flight_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return revisions.orphan_flight_corrections(read_flights(spark, folder), read_corrections(spark, folder))


def late_flight_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return revisions.late_flight_corrections(read_corrections(spark, folder))


def corrected_flight_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    return revisions.corrected_flight_summary_report(read_flights(spark, folder), read_corrections(spark, folder))


def corrections_per_airline(spark: SparkSession, folder: str) -> DataFrame:
    return reconciliation.corrections_per_airline(read_flights(spark, folder), read_corrections(spark, folder))


def log_vs_flights_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return reconciliation.log_vs_flights_coverage(read_flight_log(spark, folder), read_flights(spark, folder))


# --- the flights CSV files --------------------------------------------------


def ingest_flight_csv(spark: SparkSession, folder: str) -> DataFrame:
    return csv_ingest.ingest_flight_csv(read_flight_csv_lines(spark, folder))


def flight_csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return csv_ingest.flight_csv_quarantine(read_flight_csv_lines(spark, folder))


def flight_summary_report_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    return csv_ingest.flight_summary_report_from_csv(read_flight_csv_lines(spark, folder))


def infer_flight_csv_schema(spark: SparkSession, folder: str) -> DataFrame:
    return csv_ingest.infer_flight_csv_schema(read_flight_csv_lines(spark, folder))


def incremental_flight_csv_ingest(
    spark: SparkSession, folder: str, files_per_run: int = 5, store: str | None = None
) -> DataFrame:
    """Loads the CSV files that ``store`` doesn't have yet, in several runs, and returns the loaded table."""
    lines = read_flight_csv_lines(spark, folder)
    table, quarantine, manifest = csv_ingest.incremental_paths(store or work_path(spark, "csv_ingest"))
    while csv_ingest.ingest_new_csv_files(lines, table, quarantine, manifest, max_files=files_per_run):
        pass
    return csv_ingest.read_ingested(spark, table)


def flight_answers_report(spark: SparkSession, folder: str) -> DataFrame:
    return batch_jobs.flight_answers_report(read_flight_log(spark, folder), read_flight_csv_lines(spark, folder))


# --- log timing -------------------------------------------------------------


def daily_pair_counts_with_lateness(spark: SparkSession, folder: str) -> DataFrame:
    return log_reports.daily_pair_counts_with_lateness(read_flight_log(spark, folder))


def sorted_airline_pairs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The whole pair list in order; also written to the new path ``out`` as files in that order."""
    pairs = log_reports.sorted_airline_pairs(read_flight_log(spark, folder))
    if out is None:
        return pairs
    write_sorted(pairs, out, ["list_position"])
    return spark.read.schema(pairs.schema).parquet(out)


def airline_pair_cooccurrence_trend(spark: SparkSession, folder: str) -> DataFrame:
    return log_reports.airline_pair_cooccurrence_trend(read_flight_log(spark, folder))


def delay_carried_to_next_flight(spark: SparkSession, folder: str) -> DataFrame:
    return flight_reports.delay_carried_to_next_flight(read_flights(spark, folder))


def corrected_flight_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return revisions.corrected_flight_conflicts(read_flights(spark, folder), read_corrections(spark, folder))


def flight_correction_audit(spark: SparkSession, folder: str) -> DataFrame:
    return revisions.flight_correction_audit(read_flights(spark, folder), read_corrections(spark, folder))


def one_stop_connections(spark: SparkSession, folder: str) -> DataFrame:
    return connections.one_stop_connections(read_flights(spark, folder))


def clean_flights_table(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the cleaned flights table and returns it."""
    cleaned = reference_checks.clean_flights_table(
        read_flights(spark, folder), read_airlines(spark, folder), read_airports(spark, folder)
    )
    return stored(cleaned, "clean_flights")


def refresh_flights_store(
    spark: SparkSession, folder: str, store: str | None = None, files_per_run: int | None = None
) -> DataFrame:
    """Brings a stored flights table up to date and returns it; without ``store`` a new one is made."""
    store = store or work_path(spark, "flights_store")
    lines, corrections = read_flight_csv_lines(spark, folder), read_corrections(spark, folder)
    flights_store.start_flights_store(store, read_flights(spark, folder))
    while flights_store.refresh_flights_store(store, lines, corrections, files_per_run) and files_per_run:
        pass
    return flights_store.read_flights_store(spark, store)


def flight_answers_by_delivery(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Adds the CSV files that ``store`` doesn't know yet and returns the answers after each delivery month."""
    store = store or work_path(spark, "flight_answers")
    lines = read_flight_csv_lines(spark, folder)
    new = stored(lines.select("source_file").distinct().join(answers_by_delivery.stored_files(spark, store), "source_file", "left_anti"), "new_files")
    answers_by_delivery.add_delivery(lines.join(new, "source_file", "left_semi"), store)
    return answers_by_delivery.answers_by_delivery(spark, store)


def nightly_flight_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Loads the delivered log and CSV files into ``target`` and accounts for every line."""
    target = target or work_path(spark, "nightly_load")
    return nightly_load.nightly_flight_load(read_flight_log(spark, folder), read_flight_csv_lines(spark, folder), target)


def airline_pair_changes_by_delivery(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Adds the log's deliveries to ``store`` and returns the pair counts that each delivery changed."""
    store = store or work_path(spark, "pair_changes")
    pair_changes.add_log_delivery(read_flight_log(spark, folder), store)
    return pair_changes.read_pair_changes(spark, store)


def flights_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes every version of each flight with the time it was valid (to the new path ``out``) and returns it."""
    history = row_history(read_flights(spark, folder), read_corrections(spark, folder))
    if out is None:
        return stored(history, "flights_history")
    history.write.parquet(out)
    return spark.read.schema(history.schema).parquet(out)


def frequent_airline_groups(spark: SparkSession, folder: str) -> DataFrame:
    return airline_groups.frequent_airline_groups(read_flight_log(spark, folder))


def next_flight_after_cancellation(spark: SparkSession, folder: str) -> DataFrame:
    return rebooking.next_flight_after_cancellation(read_flights(spark, folder))
