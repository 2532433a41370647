"""Reconciling the feeds: the log against the flights table, and corrections per carrier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.corrections import MICROS_PER_DAY, flight_keys_named
from contrail.operators.log_lines import clean_flight_log, with_valid_dates
from contrail.plans import log_reports
from contrail.sources.schemas import FLIGHT_KEY


def log_vs_flights_coverage(lines: DataFrame, flights: DataFrame) -> DataFrame:
    """Per day of the log and airline: cleaned log lines against flights rows.

    Both sides are counted per (date, airline) first, so the full outer join
    sees one row per day and airline string, not per flight. Flight rows are
    kept only for days that appear in the log. Missing counts are 0.
    """
    log = (
        with_valid_dates(clean_flight_log(lines))
        .filter(F.col("airline").isNotNull())
        .groupBy(F.col("flight_day").alias("flight_date"), "airline")
        .agg(F.count(F.lit(1)).alias("log_lines"))
    )
    days = log.select("flight_date").distinct()
    rows = (
        flights.filter(F.col("FlightDate").isNotNull())
        .groupBy(F.col("FlightDate").alias("flight_date"), F.col("Airline").alias("airline"))
        .agg(F.count(F.lit(1)).alias("flight_rows"))
        .join(days, "flight_date", "left_semi")
    )
    return log.join(rows, ["flight_date", "airline"], "full_outer").select(
        "flight_date",
        "airline",
        F.coalesce("log_lines", F.lit(0)).alias("log_lines"),
        F.coalesce("flight_rows", F.lit(0)).alias("flight_rows"),
    )


def corrections_per_airline(flights: DataFrame, corrections: DataFrame, late_days: int = 30) -> DataFrame:
    """Per airline: distinct revisions, those sent more than ``late_days`` late, and orphans.

    Flights are reduced to the distinct keys some revision names (filtered
    where they lie, see :func:`flight_keys_named`) and joined once to the
    distinct revisions; every measure is a conditional count over that join.
    """
    revisions = corrections.select("correction_id", *FLIGHT_KEY, "revised_at").dropDuplicates(["correction_id"])
    keys = flight_keys_named(flights, corrections).withColumn("_known", F.lit(True))
    elapsed = F.unix_micros("revised_at") - F.unix_date("FlightDate").cast("long") * MICROS_PER_DAY
    joined = revisions.join(keys, list(FLIGHT_KEY), "left")
    return joined.groupBy(F.col("Airline").alias("airline")).agg(
        F.count(F.lit(1)).alias("revisions"),
        F.count_if(elapsed > late_days * MICROS_PER_DAY).alias("late_revisions"),
        F.count_if(F.col("_known").isNull()).alias("orphan_revisions"),
    )


# Reference SQL (DuckDB) over views ``flight_log``, ``flights`` and ``flight_corrections``.
CORRECTIONS_PER_AIRLINE_SQL = """
WITH r AS (SELECT DISTINCT correction_id, FlightDate, Airline, Flight_Number_Operating_Airline, Origin, revised_at
           FROM flight_corrections),
k AS (SELECT DISTINCT FlightDate, Airline, Flight_Number_Operating_Airline, Origin FROM flights)
SELECT r.Airline AS airline, count(*) AS revisions,
       count(*) FILTER (WHERE epoch_us(r.revised_at) - epoch_us(CAST(r.FlightDate AS TIMESTAMP)) > 30 * 86400000000)
           AS late_revisions,
       count(*) FILTER (WHERE k.Airline IS NULL) AS orphan_revisions
FROM r LEFT JOIN k
  ON r.FlightDate = k.FlightDate AND r.Airline = k.Airline
 AND r.Flight_Number_Operating_Airline = k.Flight_Number_Operating_Airline AND r.Origin = k.Origin
GROUP BY 1"""

LOG_VS_FLIGHTS_COVERAGE_SQL = f"""WITH {log_reports.CLEAN_LOG_CTE},
log AS (SELECT flight_day AS flight_date, airline, count(*) AS log_lines FROM valid
        WHERE airline IS NOT NULL GROUP BY 1, 2),
rows AS (SELECT FlightDate AS flight_date, Airline AS airline, count(*) AS flight_rows FROM flights
         WHERE FlightDate IN (SELECT flight_date FROM log) GROUP BY 1, 2)
SELECT coalesce(l.flight_date, r.flight_date) AS flight_date, coalesce(l.airline, r.airline) AS airline,
       coalesce(l.log_lines, 0) AS log_lines, coalesce(r.flight_rows, 0) AS flight_rows
FROM log l FULL OUTER JOIN rows r ON l.flight_date = r.flight_date AND l.airline = r.airline"""
