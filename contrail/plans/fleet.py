"""How an airline's aircraft meet: which of them could have taken over each other's departures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.cooccurrence import count_group_items, sum_pair_weights, weighted_group_pairs_in_blocks


def aircraft_swap_candidates(flights: DataFrame) -> DataFrame:
    """Per airline and pair of its aircraft, the departures the two could have exchanged.

    On a day on which both left the same airport, that is the smaller number of
    their departures there. Cancelled flights and flights without an aircraft,
    date, airport or airline don't count. An airline can have hundreds of
    aircraft at its hub in a day, so the pairs are formed in blocks.
    """
    flown = flights.filter(F.col("Cancelled") == F.lit(False)).select(
        F.col("Airline").alias("airline"), "FlightDate", "Origin", F.col("Tail_Number").alias("aircraft")
    )
    place = ["airline", "FlightDate", "Origin"]
    counts = count_group_items(flown.dropna(), place, "aircraft")
    pairs = weighted_group_pairs_in_blocks(counts, place, "aircraft", a="aircraft_a", b="aircraft_b")
    return sum_pair_weights(pairs, by=["airline"], a="aircraft_a", b="aircraft_b", out="shared_departures")


# Reference SQL (DuckDB) over a view ``flights``.
AIRCRAFT_SWAP_CANDIDATES_SQL = """
WITH departures AS (
    SELECT Airline AS airline, FlightDate, Origin, Tail_Number AS aircraft, count(*) AS n
    FROM flights WHERE NOT Cancelled AND Tail_Number IS NOT NULL
    GROUP BY ALL
)
SELECT x.airline, x.aircraft AS aircraft_a, y.aircraft AS aircraft_b,
       CAST(sum(least(x.n, y.n)) AS BIGINT) AS shared_departures
FROM departures x JOIN departures y
    ON x.airline = y.airline AND x.FlightDate = y.FlightDate AND x.Origin = y.Origin AND x.aircraft < y.aircraft
GROUP BY 1, 2, 3"""
