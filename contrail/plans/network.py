"""The route network: airport importance and reachability from Chicago."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.graph import airport_nodes, flown_edges, hops_from, pagerank


def airport_route_pagerank(flights: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of every airport over routes weighted by flights not cancelled."""
    return pagerank(airport_nodes(flights), flown_edges(flights), damping=damping)


def airport_hops_from_city(flights: DataFrame, city: str = "Chicago, IL") -> DataFrame:
    """Fewest flown legs from any airport of ``city`` to every reachable airport."""
    sources = flights.filter(F.col("OriginCityName") == city).select(F.col("Origin").alias("node"))
    edges = flown_edges(flights)
    return hops_from(sources, edges)


# Reference SQL (DuckDB) over a view ``flights``: breadth-first search as a
# recursive query, bounded by the number of airports.
AIRPORT_HOPS_FROM_CHICAGO_SQL = """
WITH RECURSIVE
edges AS (SELECT DISTINCT Origin AS s, Dest AS d FROM flights WHERE NOT Cancelled),
sources AS (SELECT DISTINCT Origin AS a FROM flights WHERE OriginCityName = 'Chicago, IL'),
airports AS (SELECT count(*) AS n FROM (SELECT Origin FROM flights UNION SELECT Dest FROM flights)),
reach(a, h) AS (
    SELECT a, 0 FROM sources
    UNION
    SELECT e.d, r.h + 1 FROM reach r JOIN edges e ON e.s = r.a WHERE r.h < (SELECT n FROM airports)
)
SELECT a AS airport, CAST(min(h) AS INTEGER) AS hops FROM reach GROUP BY 1"""
