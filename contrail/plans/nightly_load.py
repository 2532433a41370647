"""The nightly run: clean tables, quarantine and report from the delivered log and CSV files.

Everything goes to one folder. ``clean_log`` and ``flights`` hold the usable rows and
``log_quarantine`` and ``flights_quarantine`` the rejected lines with the reason, all by source
file: a file that is loaded again replaces its rows. ``airline_pairs`` and ``flight_answers`` are the report.
The result accounts for every delivered line, from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.values import is_valid_iso_date
from contrail.operators.flight_csv import parse_flight_csv
from contrail.operators.log_lines import LOG_COLUMNS
from contrail.plans.csv_ingest import FLIGHT_CSV_QUARANTINE_SQL, INGEST_FLIGHT_CSV_SQL, write_accepted_and_rejected
from contrail.plans.flight_reports import flight_summary_report
from contrail.plans.log_reports import CLEAN_FLIGHT_LOG_SQL, FLIGHT_LOG_BAD_DATES_SQL, cleaned_log, sorted_airline_pairs
from contrail.sources.schemas import FLIGHT_COLUMNS, FLIGHTS_SCHEMA, LINE_SCHEMA
from contrail.sources.tables import read_if_present, read_written
from contrail.sources.writers import write_partitioned

REPORTS = ["airline_pairs", "flight_answers"]


def _account(feed: str, lines: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Lines, loaded rows and quarantined lines of each delivered file."""
    counts = lines.groupBy("source_file").agg(F.count("*").alias("lines"))
    for name, path in (("loaded", table), ("quarantined", quarantine)):
        written = read_if_present(lines.sparkSession, path)
        if written is None:
            counts = counts.withColumn(name, F.lit(0).cast("long"))
        else:
            own = written.groupBy(F.col("source_file").cast("string").alias("source_file")).agg(F.count("*").alias(name))
            counts = counts.join(own, "source_file", "left").withColumn(name, F.coalesce(name, F.lit(0)))
    skipped = F.col("lines") - F.col("loaded") - F.col("quarantined")
    return counts.select(F.lit(feed).alias("feed"), "source_file", "lines", "loaded", "quarantined", skipped.alias("skipped"))


def nightly_flight_load(log_lines: DataFrame, csv_lines: DataFrame, target: str) -> DataFrame:
    """Loads both feeds into ``target``; returns ``feed, source_file, lines, loaded, quarantined, skipped``."""
    target = target.rstrip("/")
    log = f"{target}/clean_log", f"{target}/log_quarantine"
    csv = f"{target}/flights", f"{target}/flights_quarantine"
    reason = F.when(~is_valid_iso_date("flight_date"), "bad_date")
    write_accepted_and_rejected(cleaned_log(log_lines).withColumn("reason", reason), LOG_COLUMNS, *log)
    write_accepted_and_rejected(parse_flight_csv(csv_lines), FLIGHT_COLUMNS, *csv)
    flights = read_written(csv_lines.sparkSession, csv[0], T.StructType([*FLIGHTS_SCHEMA.fields, LINE_SCHEMA["source_file"]]))
    # The folder may hold files of earlier nights too.
    answers = flight_summary_report(flights.join(csv_lines.select("source_file").distinct(), "source_file", "left_semi"))
    for name, report in zip(REPORTS, (sorted_airline_pairs(log_lines), answers), strict=True):
        # One partition, so that the report of the last run is replaced.
        write_partitioned(report.withColumn("run", F.lit("last")), f"{target}/{name}", ["run"])
    return _account("log", log_lines, *log).unionByName(_account("csv", csv_lines, *csv))


def _account_sql(feed: str, lines: str, loaded: str, quarantined: str) -> str:
    return f"""
SELECT '{feed}' AS feed, source_file, count(*) AS lines, count(a.line_id) AS loaded, count(q.line_id) AS quarantined,
       count(*) - count(a.line_id) - count(q.line_id) AS skipped
FROM {lines} l LEFT JOIN ({loaded}) a USING (line_id) LEFT JOIN (SELECT line_id FROM ({quarantined})) q USING (line_id)
GROUP BY 2"""


_VALID_LOG_SQL = f"SELECT line_id FROM ({CLEAN_FLIGHT_LOG_SQL}) WHERE line_id NOT IN (SELECT line_id FROM ({FLIGHT_LOG_BAD_DATES_SQL}))"

# Reference SQL (DuckDB) over views ``flight_log`` and ``flight_csv_lines``.
NIGHTLY_FLIGHT_LOAD_SQL = (
    _account_sql("log", "flight_log", _VALID_LOG_SQL, FLIGHT_LOG_BAD_DATES_SQL)
    + "\nUNION ALL"
    + _account_sql("csv", "flight_csv_lines", f"SELECT line_id FROM ({INGEST_FLIGHT_CSV_SQL})", FLIGHT_CSV_QUARANTINE_SQL)
)
