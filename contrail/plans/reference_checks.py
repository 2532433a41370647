"""Validation and enrichment of flights against the airline and airport reference tables.

The reference tables are small dimension tables. They are joined without a
broadcast hint: Spark broadcasts a side only when its size estimate is under
``spark.sql.autoBroadcastJoinThreshold`` (and adaptive execution re-checks
the real size at run time), and falls back to a sort-merge join otherwise.
Validation counts the flights per distinct value first, so the joins see one
row per distinct name or code instead of one per flight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.text import normalize_name
from contrail.sources.schemas import FLIGHT_COLUMNS


def _airline_codes(airlines: DataFrame) -> DataFrame:
    # One code per name, so that the enrichment never multiplies flight rows.
    return airlines.groupBy(F.col("name").alias("_name")).agg(F.min("code").alias("airline_code"))


def _airport_ids(airports: DataFrame) -> DataFrame:
    return airports.groupBy(F.col("code").alias("_code")).agg(F.min("airport_id").alias("_airport_id"))


def flights_with_reference_ids(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Every flight row plus ``airline_code``, ``origin_airport_id`` and ``dest_airport_id`` (NULL when unknown)."""
    ids = _airport_ids(airports)
    origin_ids = ids.select(F.col("_code").alias("_o"), F.col("_airport_id").alias("origin_airport_id"))
    dest_ids = ids.select(F.col("_code").alias("_d"), F.col("_airport_id").alias("dest_airport_id"))
    return (
        flights.join(_airline_codes(airlines), F.col("Airline") == F.col("_name"), "left")
        .join(origin_ids, F.col("Origin") == F.col("_o"), "left")
        .join(dest_ids, F.col("Dest") == F.col("_d"), "left")
        .select(*FLIGHT_COLUMNS, "airline_code", "origin_airport_id", "dest_airport_id")
    )


def unknown_flight_references(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """(kind, value, row_count) for airline names, airport codes and origin cities the references do not know."""
    names = airlines.select(F.col("name").alias("value")).distinct()
    codes = airports.select(F.col("code").alias("value")).distinct()

    def unknown(kind: str, column: str, known: DataFrame) -> DataFrame:
        counts = flights.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
        return counts.join(known, "value", "left_anti").select(F.lit(kind).alias("kind"), "value", "row_count")

    cities = airports.groupBy(F.col("code").alias("_code")).agg(F.collect_set("city_name").alias("_cities"))
    city_counts = flights.groupBy("Origin", "OriginCityName").agg(F.count(F.lit(1)).alias("row_count"))
    wrong_city = (
        city_counts.join(cities, F.col("Origin") == F.col("_code"))
        .filter(~F.array_contains("_cities", F.col("OriginCityName")))
        .groupBy(F.col("OriginCityName").alias("value"))
        .agg(F.sum("row_count").alias("row_count"))
        .select(F.lit("origin_city").alias("kind"), "value", "row_count")
    )
    return (
        unknown("airline", "Airline", names)
        .unionByName(unknown("origin", "Origin", codes))
        .unionByName(unknown("dest", "Dest", codes))
        .unionByName(wrong_city)
    )


def clean_flights_table(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights with standard airline and city names, the month of their date, and each row once.

    Airline names match in any case and with white space around them, cities by
    airport code; what the references don't know stays as it is. Of several
    matches the one with the smallest id decides. Cleaning twice changes nothing.
    """
    names = airlines.groupBy(normalize_name("name").alias("_name")).agg(F.min_by("name", "airline_id").alias("_airline"))
    cities = airports.groupBy(F.col("code").alias("_code")).agg(F.min_by("city_name", "airport_id").alias("_city"))
    origins = cities.select(F.col("_code").alias("_o"), F.col("_city").alias("_origin_city"))
    dests = cities.select(F.col("_code").alias("_d"), F.col("_city").alias("_dest_city"))
    known = (
        flights.join(names, normalize_name("Airline") == F.col("_name"), "left")
        .join(origins, F.col("Origin") == F.col("_o"), "left")
        .join(dests, F.col("Dest") == F.col("_d"), "left")
    )
    standard = {
        "Month": F.coalesce(F.month("FlightDate"), "Month"),
        "Airline": F.coalesce("_airline", "Airline"),
        "OriginCityName": F.coalesce("_origin_city", "OriginCityName"),
        "DestCityName": F.coalesce("_dest_city", "DestCityName"),
    }
    return known.select(*[standard.get(c, F.col(c)).alias(c) for c in FLIGHT_COLUMNS]).distinct()


# Reference SQL (DuckDB) over views ``flights``, ``airlines`` and ``airports``.
UNKNOWN_FLIGHT_REFERENCES_SQL = """
SELECT 'airline' AS kind, Airline AS value, count(*) AS row_count FROM flights
WHERE Airline NOT IN (SELECT name FROM airlines) GROUP BY 2
UNION ALL
SELECT 'origin', Origin, count(*) FROM flights WHERE Origin NOT IN (SELECT code FROM airports) GROUP BY 2
UNION ALL
SELECT 'dest', Dest, count(*) FROM flights WHERE Dest NOT IN (SELECT code FROM airports) GROUP BY 2
UNION ALL
SELECT 'origin_city', f.OriginCityName, count(*) FROM flights f
WHERE f.Origin IN (SELECT code FROM airports)
  AND NOT EXISTS (SELECT 1 FROM airports a WHERE a.code = f.Origin AND a.city_name = f.OriginCityName)
GROUP BY 2"""

FLIGHTS_WITH_REFERENCE_IDS_SQL = """
SELECT f.*, al.airline_code, o.airport_id AS origin_airport_id, d.airport_id AS dest_airport_id
FROM flights f
LEFT JOIN (SELECT name, min(code) AS airline_code FROM airlines GROUP BY 1) al ON f.Airline = al.name
LEFT JOIN (SELECT code, min(airport_id) AS airport_id FROM airports GROUP BY 1) o ON f.Origin = o.code
LEFT JOIN (SELECT code, min(airport_id) AS airport_id FROM airports GROUP BY 1) d ON f.Dest = d.code"""


CLEAN_FLIGHTS_TABLE_SQL = r"""
WITH al AS (SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS k, arg_min(name, airline_id) AS name FROM airlines GROUP BY 1),
ap AS (SELECT code, arg_min(city_name, airport_id) AS city FROM airports GROUP BY 1)
SELECT DISTINCT f.* REPLACE (
  CAST(coalesce(month(FlightDate), Month) AS INTEGER) AS Month, coalesce(al.name, Airline) AS Airline,
  coalesce(o.city, OriginCityName) AS OriginCityName, coalesce(d.city, DestCityName) AS DestCityName)
FROM flights f LEFT JOIN al ON lower(regexp_replace(f.Airline, '^\s+|\s+$', '', 'g')) = al.k
LEFT JOIN ap o ON f.Origin = o.code LEFT JOIN ap d ON f.Dest = d.code"""
