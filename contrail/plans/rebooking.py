"""How long passengers of a cancelled flight waited for the next one between the same airports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.plans.connections import clock_minutes

DAY = 24 * 60


def _next_departures(flights: DataFrame, route: list[str], name: str) -> DataFrame:
    """``route``, ``minute`` and the next later ``minute`` of a flight that was operated, as ``name``.

    Looks through the rest of the day first. Only if nothing follows there, the first departure
    of the next day that has one counts, found in a table with one row per route and day.
    """
    times = flights.groupBy(*route, "minute").agg(F.bool_or("operated").alias("operated"))
    times = times.withColumn("day", F.floor(F.col("minute") / DAY))
    operated = F.when(F.col("operated"), F.col("minute"))
    # From the latest time back, so that each row only adds to what is known.
    later = Window.partitionBy(*route, "day").orderBy(F.desc("minute")).rowsBetween(Window.unboundedPreceding, -1)
    next_days = Window.partitionBy(*route).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = times.groupBy(*route, "day").agg(F.min(operated).alias("first")).withColumn("next_day", F.min("first").over(next_days))
    times = times.withColumn("same_day", F.min(operated).over(later))
    found = times.join(days.select(*route, "day", "next_day"), [*route, "day"])
    return found.select(*route, "minute", F.coalesce("same_day", "next_day").alias(name))


def next_flight_after_cancellation(flights: DataFrame) -> DataFrame:
    """Per cancelled flight: minutes to the next operated one on its route, with any airline and with its own."""
    minute = F.unix_date("FlightDate").cast("long") * DAY + clock_minutes(F.col("CRSDepTime"))
    operated = ~F.col("Cancelled") & ~F.coalesce("Diverted", F.lit(False))
    flights = flights.filter("FlightDate IS NOT NULL").withColumn("minute", minute).withColumn("operated", operated)
    flight = ["FlightDate", "CRSDepTime", "Airline", "Flight_Number_Operating_Airline", "Origin", "Dest"]
    cancelled = flights.filter("Cancelled").select(*flight, "minute").distinct()
    route, own = ["Origin", "Dest"], ["Origin", "Dest", "Airline"]
    found = cancelled.join(_next_departures(flights, route, "next"), [*route, "minute"])
    found = found.join(_next_departures(flights, own, "next_own"), [*own, "minute"])
    return found.select(
        *flight, (F.col("next") - F.col("minute")).alias("wait_minutes"), (F.col("next_own") - F.col("minute")).alias("own_airline_wait_minutes")
    )


# Reference SQL (DuckDB) over a view ``flights``.
NEXT_FLIGHT_AFTER_CANCELLATION_SQL = """
WITH timed AS (
    SELECT *, (FlightDate - DATE '1970-01-01') * 1440 + CRSDepTime // 100 * 60 + CRSDepTime % 100 AS t
    FROM flights WHERE FlightDate IS NOT NULL),
gone AS (SELECT DISTINCT Origin, Dest, Airline, t FROM timed WHERE NOT Cancelled AND Diverted IS NOT TRUE),
lost AS (SELECT DISTINCT FlightDate, CRSDepTime, Airline, Flight_Number_Operating_Airline, Origin, Dest, t FROM timed WHERE Cancelled)
SELECT l.FlightDate, l.CRSDepTime, l.Airline, l.Flight_Number_Operating_Airline, l.Origin, l.Dest,
       CAST(min(g.t) - l.t AS BIGINT) AS wait_minutes,
       CAST(min(g.t) FILTER (WHERE g.Airline = l.Airline) - l.t AS BIGINT) AS own_airline_wait_minutes
FROM lost l LEFT JOIN gone g ON g.Origin = l.Origin AND g.Dest = l.Dest AND g.t > l.t
GROUP BY 1, 2, 3, 4, 5, 6, l.t"""
