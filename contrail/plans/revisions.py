"""Flight corrections: net revisions per flight, their merge, and follow-up lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.operators.corrections import (
    apply_corrections,
    late_corrections,
    latest_corrections,
    orphan_corrections,
)
from contrail.plans.flight_reports import flight_summary_report
from contrail.sources.schemas import CORRECTABLE_COLUMNS, FLIGHT_KEY


def latest_flight_corrections(corrections: DataFrame) -> DataFrame:
    """Per flight key: the newest value each column was set to, revisions and last revision time."""
    return latest_corrections(corrections).select(
        *FLIGHT_KEY, *CORRECTABLE_COLUMNS, "revisions", "last_revised_at"
    )


def apply_flight_corrections(flights: DataFrame, corrections: DataFrame) -> DataFrame:
    """All flight rows with their net corrections merged in, column by column."""
    return apply_corrections(flights, latest_corrections(corrections))


def orphan_flight_corrections(flights: DataFrame, corrections: DataFrame) -> DataFrame:
    """Revisions whose flight key matches no flight."""
    return orphan_corrections(corrections, flights)


def late_flight_corrections(corrections: DataFrame, days: int = 30) -> DataFrame:
    """Revisions sent more than ``days`` days after the flight date."""
    return late_corrections(corrections, days)


def corrected_flight_summary_report(flights: DataFrame, corrections: DataFrame) -> DataFrame:
    """The four report answers after the corrections are merged."""
    return flight_summary_report(apply_flight_corrections(flights, corrections))


def corrected_flight_conflicts(flights: DataFrame, corrections: DataFrame) -> DataFrame:
    """Flight keys whose values contradict each other after the merge, per kind of conflict."""
    conflicts = {
        "cancelled_and_diverted": "Cancelled AND Diverted",
        "cancelled_with_airtime": "Cancelled AND AirTime IS NOT NULL",
        "diverted_with_airtime": "Diverted AND AirTime IS NOT NULL",
        "no_departure_time": "NOT Cancelled AND DepTime IS NULL",
        "wrong_month": "Month <> month(FlightDate)",
    }
    found = F.array_compact(F.array(*[F.when(F.expr(test), name) for name, test in conflicts.items()]))
    merged = apply_flight_corrections(flights, corrections)
    return (
        merged.select(F.explode(found).alias("conflict"), *FLIGHT_KEY)
        .groupBy("conflict", *FLIGHT_KEY)
        .agg(F.count("*").alias("flight_rows"))
    )


def flight_correction_audit(flights: DataFrame, corrections: DataFrame) -> DataFrame:
    """Which revision changed which column of which flight key, and in how many rows."""

    def newest(name: str) -> Column:
        return F.max(F.when(F.col(name).isNotNull(), F.struct("revised_at", "correction_id", F.col(name).alias("value"))))

    latest = corrections.groupBy(*FLIGHT_KEY).agg(*[newest(c).alias(f"_{c}") for c in CORRECTABLE_COLUMNS])
    changes = [
        F.when(
            F.col(f"_{c}").isNotNull() & ~F.col(c).eqNullSafe(F.col(f"_{c}.value")),
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_{c}.correction_id").alias("correction_id"),
                F.col(f"_{c}.revised_at").alias("revised_at"),
            ),
        )
        for c in CORRECTABLE_COLUMNS
    ]
    changed = flights.join(latest, list(FLIGHT_KEY)).select(*FLIGHT_KEY, F.inline(F.array_compact(F.array(*changes))))
    return changed.groupBy(*FLIGHT_KEY, "column_name", "correction_id", "revised_at").agg(F.count("*").alias("changed_rows"))


def merge_corrections_into_table(
    flights: DataFrame, corrections: DataFrame, out_path: str
) -> None:
    """Writes the corrected flights table to ``out_path``, a new table version.

    Parquet files are immutable, so the merge writes a new version instead of
    rewriting the input in place; readers switch to it when it is complete.
    The target must not exist yet (nothing is replaced). Merging the same
    corrections into the result again gives the same table.
    """
    apply_flight_corrections(flights, corrections).write.mode("errorifexists").parquet(out_path)


# Reference SQL (DuckDB) over views ``flights`` and ``flight_corrections``.
LATEST_FLIGHT_CORRECTIONS_SQL = """
SELECT FlightDate, Airline, Flight_Number_Operating_Airline, Origin,
       arg_max(Cancelled, (revised_at, correction_id)) FILTER (WHERE Cancelled IS NOT NULL) AS Cancelled,
       arg_max(Diverted, (revised_at, correction_id)) FILTER (WHERE Diverted IS NOT NULL) AS Diverted,
       arg_max(DepTime, (revised_at, correction_id)) FILTER (WHERE DepTime IS NOT NULL) AS DepTime,
       arg_max(AirTime, (revised_at, correction_id)) FILTER (WHERE AirTime IS NOT NULL) AS AirTime,
       count(DISTINCT correction_id) AS revisions, max(revised_at) AS last_revised_at
FROM flight_corrections GROUP BY 1, 2, 3, 4"""

APPLY_FLIGHT_CORRECTIONS_SQL = f"""
WITH c AS ({LATEST_FLIGHT_CORRECTIONS_SQL})
SELECT f.FlightDate, f.Month, f.Airline, f.Origin, f.OriginCityName, f.Dest, f.DestCityName,
       coalesce(c.Cancelled, f.Cancelled) AS Cancelled, coalesce(c.Diverted, f.Diverted) AS Diverted,
       f.CRSDepTime, coalesce(c.DepTime, f.DepTime) AS DepTime, f.DepDelay, f.ArrTime, f.ArrDelay,
       coalesce(c.AirTime, f.AirTime) AS AirTime, f.Distance, f.Flight_Number_Operating_Airline, f.Tail_Number
FROM flights f LEFT JOIN c
  ON f.FlightDate = c.FlightDate AND f.Airline = c.Airline
 AND f.Flight_Number_Operating_Airline = c.Flight_Number_Operating_Airline AND f.Origin = c.Origin"""

ORPHAN_FLIGHT_CORRECTIONS_SQL = """
SELECT DISTINCT correction_id, FlightDate, Airline, Flight_Number_Operating_Airline, Origin, revised_at
FROM flight_corrections c
WHERE NOT EXISTS (
    SELECT 1 FROM flights f
    WHERE f.FlightDate = c.FlightDate AND f.Airline = c.Airline
      AND f.Flight_Number_Operating_Airline = c.Flight_Number_Operating_Airline AND f.Origin = c.Origin)"""

LATE_FLIGHT_CORRECTIONS_SQL = """
SELECT DISTINCT correction_id, FlightDate, revised_at,
       CAST(floor((epoch_us(revised_at) - epoch_us(CAST(FlightDate AS TIMESTAMP))) / 86400000000.0) AS INTEGER) AS days_late
FROM flight_corrections
WHERE epoch_us(revised_at) - epoch_us(CAST(FlightDate AS TIMESTAMP)) > 30 * 86400000000"""

CORRECTED_FLIGHT_SUMMARY_REPORT_SQL = f"""
WITH fixed AS ({APPLY_FLIGHT_CORRECTIONS_SQL})
SELECT (SELECT airline FROM (
            SELECT Airline AS airline, count(*) AS n FROM fixed WHERE Cancelled AND Month = 9
            GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 1)) AS airline,
       (SELECT count(*) FROM fixed WHERE FlightDate BETWEEN DATE '2021-11-20' AND DATE '2021-11-30' AND Diverted)
           AS diverted_flights,
       (SELECT avg(AirTime) FROM fixed WHERE OriginCityName = 'Nashville, TN' AND DestCityName = 'Chicago, IL')
           AS avg_airtime,
       (SELECT count(*) FROM (SELECT DISTINCT FlightDate FROM fixed WHERE DepTime IS NULL)) AS missing_dates"""

CORRECTED_FLIGHT_CONFLICTS_SQL = f"""
WITH m AS ({APPLY_FLIGHT_CORRECTIONS_SQL}), c AS (
  SELECT 'cancelled_and_diverted' AS conflict, * FROM m WHERE Cancelled AND Diverted
  UNION ALL SELECT 'cancelled_with_airtime', * FROM m WHERE Cancelled AND AirTime IS NOT NULL
  UNION ALL SELECT 'diverted_with_airtime', * FROM m WHERE Diverted AND AirTime IS NOT NULL
  UNION ALL SELECT 'no_departure_time', * FROM m WHERE NOT Cancelled AND DepTime IS NULL
  UNION ALL SELECT 'wrong_month', * FROM m WHERE Month <> month(FlightDate))
SELECT conflict, FlightDate, Airline, Flight_Number_Operating_Airline, Origin, count(*) AS flight_rows
FROM c GROUP BY ALL"""

FLIGHT_CORRECTION_AUDIT_SQL = " UNION ALL ".join(
    f"""
SELECT f.FlightDate, f.Airline, f.Flight_Number_Operating_Airline, f.Origin, '{name}' AS column_name,
       c.correction_id, c.revised_at, count(*) AS changed_rows
FROM flights f JOIN (
  SELECT DISTINCT ON (FlightDate, Airline, Flight_Number_Operating_Airline, Origin) *
  FROM flight_corrections WHERE {name} IS NOT NULL
  ORDER BY FlightDate, Airline, Flight_Number_Operating_Airline, Origin, revised_at DESC, correction_id DESC) c
USING (FlightDate, Airline, Flight_Number_Operating_Airline, Origin)
WHERE f.{name} IS DISTINCT FROM c.{name} GROUP BY ALL"""
    for name in CORRECTABLE_COLUMNS
)
