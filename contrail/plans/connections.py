"""Connections with one change of plane."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.sources.schemas import FLIGHT_COLUMNS
from contrail.sources.writers import stored

DAY = 1440  # minutes
WEEK = 7 * DAY


def clock_minutes(clock: Column) -> Column:
    """Minutes since midnight of an ``hhmm`` number."""
    return F.floor(clock / 100) * 60 + clock % 100


def flight_minutes(flights: DataFrame) -> DataFrame:
    """``origin, dest, leaves, lands`` of every flight flown, in minutes since 1970-01-01.

    A flight leaves ``DepDelay`` minutes after its scheduled time and lands when
    the clock next shows ``ArrTime``. Repeated rows count once.
    """
    flown = flights.filter("NOT Cancelled AND NOT coalesce(Diverted, false)")
    flown = flown.dropna(subset=["FlightDate", "DepDelay", "ArrTime"]).select(*FLIGHT_COLUMNS).distinct()
    leaves = F.unix_date("FlightDate").cast("double") * DAY + clock_minutes(F.col("CRSDepTime")) + F.col("DepDelay")
    timed = flown.select(F.col("Origin").alias("origin"), F.col("Dest").alias("dest"), leaves.alias("leaves"), "ArrTime")
    in_air = DAY - F.pmod(F.col("leaves") - clock_minutes(F.col("ArrTime")), F.lit(float(DAY)))
    return timed.select("origin", "dest", "leaves", (F.col("leaves") + in_air).alias("lands"))


def one_stop_connections(flights: DataFrame, shortest: int = 45, longest: int = 240) -> DataFrame:
    """Which airports one change of plane connects, through where and how often.

    ``connections`` counts pairs of flights with ``shortest`` to ``longest``
    minutes between landing and leaving; ``direct_flights`` the flights
    without a change.

    Flights are counted per airport pair and minute. Departures are then summed up over time at
    every airport, so the flights within reach of a landing are the difference of two sums and
    no pair of flights is formed. An airport is spread over all weeks.
    """
    flown = stored(flight_minutes(flights), "flown")
    direct = flown.groupBy("origin", "dest").agg(F.count("*").alias("direct_flights"))
    known = flown.dropna()
    landed = known.groupBy("origin", F.col("dest").alias("via"), "lands").agg(F.count("*").alias("arrivals"))
    left = known.groupBy(F.col("origin").alias("via"), "dest", "leaves").agg(F.count("*").alias("departures"))

    def week(minute: Column) -> Column:
        return F.floor(minute / WEEK)

    landed = landed.withColumn("week", week(F.col("lands")))
    # A flight can be reached from landings of the week before, too.
    left = left.withColumn("week", F.explode(F.sequence(week(F.col("leaves") - longest), week(F.col("leaves") - shortest))))

    def connect(landed: pd.DataFrame, left: pd.DataFrame) -> pd.DataFrame:
        if landed.empty or left.empty:
            return pd.DataFrame({"origin": [], "via": [], "dest": [], "connections": []}, dtype=object)
        minutes, minute = np.unique(left["leaves"], return_inverse=True)
        dests, to = np.unique(left["dest"].to_numpy(object), return_inverse=True)
        so_far = np.zeros((len(minutes) + 1, len(dests)))
        so_far[minute + 1, to] = left["departures"]
        so_far = so_far.cumsum(0)
        lands, landing = np.unique(landed["lands"], return_inverse=True)
        origins, start = np.unique(landed["origin"].to_numpy(object), return_inverse=True)
        arrivals = np.zeros((len(origins), len(lands)))
        arrivals[start, landing] = landed["arrivals"]
        last, first = np.searchsorted(minutes, lands + longest, "right"), np.searchsorted(minutes, lands + shortest)
        found = arrivals @ (so_far[last] - so_far[first])
        a, b = np.nonzero(found)
        rows = pd.DataFrame({"origin": origins[a], "via": landed["via"].iloc[0], "dest": dests[b], "connections": found[a, b].astype(int)})
        return rows[rows["origin"] != rows["dest"]]

    weekly = landed.groupBy("via", "week").cogroup(left.groupBy("via", "week")).applyInPandas(
        connect, "origin string, via string, dest string, connections long"
    )
    found = weekly.groupBy("origin", "via", "dest").agg(F.sum("connections").alias("connections"))
    return found.join(direct, ["origin", "dest"], "left").select(
        "origin", "via", "dest", "connections", F.coalesce("direct_flights", F.lit(0)).alias("direct_flights")
    )


# Reference SQL (DuckDB) over a view ``flights``.
ONE_STOP_CONNECTIONS_SQL = """
WITH f AS (SELECT DISTINCT * FROM flights WHERE NOT Cancelled AND Diverted IS NOT TRUE
             AND FlightDate IS NOT NULL AND DepDelay IS NOT NULL AND ArrTime IS NOT NULL),
d AS (SELECT Origin AS o, Dest AS d, floor(ArrTime / 100) * 60 + ArrTime % 100 AS clock,
             date_diff('day', DATE '1970-01-01', FlightDate) * 1440
               + floor(CRSDepTime / 100) * 60 + CRSDepTime % 100 + DepDelay AS leaves FROM f),
t AS (SELECT *, leaves + 1440 - (leaves - clock) % 1440 AS lands FROM d)
SELECT a.o AS origin, a.d AS via, b.d AS dest, count(*) AS connections,
       (SELECT count(*) FROM t WHERE t.o = a.o AND t.d = b.d) AS direct_flights
FROM t a JOIN t b ON b.o = a.d AND b.d <> a.o AND b.leaves >= a.lands + 45 AND b.leaves <= a.lands + 240
GROUP BY a.o, a.d, b.d"""
