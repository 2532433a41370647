"""Reports over the typed flights table.

Every report is a lazy DataFrame over the flights rows; filters and column
lists reach the Parquet scan. Grouped reports aggregate map-side first, so
the hub airport or the largest carrier (a tenth of all rows, or far more)
costs one partial row per map task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.text import normalize_name
from contrail.operators.cooccurrence import pair_cooccurrence
from contrail.operators.ranking import top_k
from contrail.operators.relational import (
    filter_flag_in_date_range,
    filter_flag_in_month,
    filter_missing,
    filter_route,
    top_by_count,
)
from contrail.operators.sketches import approx_distinct, approx_distinct_with_null, approx_quantiles
from contrail.sources.schemas import FLIGHT_COLUMNS
from contrail.sources.writers import stored

SEPTEMBER = 9
DIVERSION_WINDOW = ("2021-11-20", "2021-11-30")
ROUTE = ("Nashville, TN", "Chicago, IL")


def most_cancelled_airline(flights: DataFrame, month: int = SEPTEMBER, year: int | None = None) -> DataFrame:
    """The airline with the most cancelled flights in ``month`` (of any year, or of ``year``)."""
    counts = (
        filter_flag_in_month(flights, "Cancelled", month, year)
        .groupBy(F.col("Airline").alias("airline"))
        .agg(F.count(F.lit(1)).alias("cancelled_flights"))
    )
    return top_by_count(counts, "airline", "cancelled_flights")


def diverted_flight_count(flights: DataFrame, start: str = DIVERSION_WINDOW[0], end: str = DIVERSION_WINDOW[1]) -> DataFrame:
    """Diverted flights with a flight date in [start, end]."""
    return filter_flag_in_date_range(flights, "Diverted", start, end).agg(
        F.count(F.lit(1)).alias("diverted_flights")
    )


def route_avg_airtime(flights: DataFrame, origin_city: str = ROUTE[0], dest_city: str = ROUTE[1]) -> DataFrame:
    """Mean air time from one city to another over all their airports (NULL when none)."""
    return filter_route(flights, origin_city, dest_city).agg(F.avg("AirTime").alias("avg_airtime"))


def missing_departure_dates(flights: DataFrame, col: str = "DepTime") -> DataFrame:
    """Distinct flight dates with at least one NULL ``col``; a NULL date counts as one date."""
    return filter_missing(flights, col).select("FlightDate").distinct().agg(
        F.count(F.lit(1)).alias("missing_dates")
    )


def flight_summary_report(
    flights: DataFrame,
    month: int = SEPTEMBER,
    diversion_window: tuple[str, str] = DIVERSION_WINDOW,
    route: tuple[str, str] = ROUTE,
) -> DataFrame:
    """The four report answers as one row, from one scan of the table.

    One grouping-sets aggregate reads the table once: the (airline) set
    carries per-airline cancellations, diversions and air-time sums, the
    (missing-departure date) set lists the dates with a NULL departure time.
    Both are partial-aggregated map-side, and the result is bounded by the
    number of airlines plus dates. A final global aggregate folds it into the
    four answers; exactly one row, also on an empty table.
    """
    start, end = (F.lit(d).cast("date") for d in diversion_window)
    cancelled = F.coalesce(F.col("Cancelled") & (F.col("Month") == month), F.lit(False))
    diverted = F.coalesce(F.col("FlightDate").between(start, end) & F.col("Diverted"), F.lit(False))
    on_route = (F.col("OriginCityName") == route[0]) & (F.col("DestCityName") == route[1])
    air = F.when(on_route, F.col("AirTime"))
    keyed = flights.withColumn("airline", F.col("Airline")).withColumn(
        "missing", F.when(F.col("DepTime").isNull(), F.struct(F.col("FlightDate").alias("d")))
    )
    sets = keyed.groupingSets([["airline"], ["missing"]], "airline", "missing").agg(
        F.grouping_id().alias("_set"),
        F.count_if(cancelled).alias("c"),
        F.count_if(diverted).alias("v"),
        F.sum(air).alias("s"),
        F.count(air).alias("k"),
    )
    # grouping_id is 1 for the (airline) set (missing aggregated away), 2 for (missing).
    per_airline = F.col("_set") == 1
    best = F.when(
        per_airline & (F.col("c") > 0),
        F.struct((-F.col("c")).alias("neg"), F.col("airline").isNull().alias("nul"), F.col("airline").alias("a")),
    )
    return sets.agg(
        F.min_by("airline", best).alias("airline"),
        F.coalesce(F.sum(F.when(per_airline, F.col("v"))), F.lit(0)).cast("bigint").alias("diverted_flights"),
        (F.sum(F.when(per_airline, F.col("s"))) / F.sum(F.when(per_airline, F.col("k")))).alias("avg_airtime"),
        F.count(F.when((F.col("_set") == 2) & F.col("missing").isNotNull(), F.lit(1))).alias("missing_dates"),
    )


def approx_missing_departure_dates(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of :func:`missing_departure_dates` (exactly 0 when there are none)."""
    return filter_missing(flights, "DepTime").agg(approx_distinct_with_null("FlightDate", rsd).alias("missing_dates"))


def approx_distinct_routes_per_airline(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per airline, an estimate of its distinct (Origin, Dest) pairs."""
    return flights.groupBy(F.col("Airline").alias("airline")).agg(
        approx_distinct(F.struct("Origin", "Dest"), rsd).cast("bigint").alias("distinct_routes")
    )


def approx_airtime_quantiles_by_route(flights: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per airport pair: exact count of air times and approximate median and 90th percentile.

    ``accuracy`` 1000 keeps each returned value within 0.1% of the target
    rank; the per-group summaries stay small enough to merge map-side for
    every route at once.
    """
    q = approx_quantiles("AirTime", [0.5, 0.9], accuracy)
    return (
        flights.filter(F.col("AirTime").isNotNull())
        .groupBy(F.col("Origin").alias("origin"), F.col("Dest").alias("dest"))
        .agg(F.count(F.lit(1)).alias("n_airtime"), q.alias("_q"))
        .select(
            "origin", "dest", "n_airtime",
            F.col("_q")[0].alias("median_airtime"), F.col("_q")[1].alias("p90_airtime"),
        )
    )


def route_delay_percentiles(flights: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per directed airport pair: completed flights and approximate median and 90th percentile arrival delay.

    Completed flights are not cancelled, not diverted and have an arrival
    delay. Quantile summaries merge map-side, so a busy route costs one
    bounded summary per map task.
    """
    completed = flights.filter(
        (F.col("Cancelled") == F.lit(False)) & (F.col("Diverted") == F.lit(False)) & F.col("ArrDelay").isNotNull()
    )
    q = approx_quantiles("ArrDelay", [0.5, 0.9], accuracy)
    return (
        completed.groupBy(F.col("Origin").alias("origin"), F.col("Dest").alias("dest"))
        .agg(F.count(F.lit(1)).alias("completed_flights"), q.alias("_q"))
        .select(
            "origin", "dest", "completed_flights",
            F.col("_q")[0].alias("median_arr_delay"), F.col("_q")[1].alias("p90_arr_delay"),
        )
    )


def monthly_airline_cancellation_rate(flights: DataFrame) -> DataFrame:
    """Flights, cancellations and their share per calendar month of the date and airline."""
    return (
        flights.filter(F.col("FlightDate").isNotNull())
        .groupBy(
            F.year("FlightDate").alias("year"), F.month("FlightDate").alias("month"), F.col("Airline").alias("airline")
        )
        .agg(F.count(F.lit(1)).alias("flights"), F.count_if(F.col("Cancelled")).alias("cancelled_flights"))
        .withColumn("cancel_share", F.col("cancelled_flights") / F.col("flights"))
    )


def diverted_flights_by_date(flights: DataFrame) -> DataFrame:
    """Flights and diverted flights per flight date."""
    return (
        flights.filter(F.col("FlightDate").isNotNull())
        .groupBy(F.col("FlightDate").alias("flight_date"))
        .agg(F.count(F.lit(1)).alias("flights"), F.count_if(F.coalesce("Diverted", F.lit(False))).alias("diverted_flights"))
    )


def missing_departure_by_date(flights: DataFrame) -> DataFrame:
    """Per date with missing departure times: how many, and how many of those were cancelled."""
    return (
        filter_missing(flights, "DepTime")
        .groupBy(F.col("FlightDate").alias("flight_date"))
        .agg(
            F.count(F.lit(1)).alias("missing_departures"),
            F.count_if(F.coalesce("Cancelled", F.lit(False))).alias("cancelled_among_them"),
        )
    )


def route_airtime_stats(flights: DataFrame) -> DataFrame:
    """Air time statistics per directed pair of exact city names."""
    return flights.groupBy(
        F.col("OriginCityName").alias("origin_city"), F.col("DestCityName").alias("dest_city")
    ).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count("AirTime").alias("airtime_flights"),
        F.avg("AirTime").alias("avg_airtime"),
        F.min("AirTime").alias("min_airtime"),
        F.max("AirTime").alias("max_airtime"),
    )


def airport_route_airtime(flights: DataFrame) -> DataFrame:
    """Flights, cancellations, mean air time and mean distance per directed airport pair."""
    return flights.groupBy(F.col("Origin").alias("origin"), F.col("Dest").alias("dest")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.coalesce("Cancelled", F.lit(False))).alias("cancelled_flights"),
        F.avg("AirTime").alias("avg_airtime"),
        F.avg("Distance").alias("avg_distance"),
    )


def airline_on_time_rate(flights: DataFrame, max_delay: float = 15.0) -> DataFrame:
    """Share of completed flights arriving at most ``max_delay`` minutes late, per airline."""
    completed = flights.filter(
        (F.col("Cancelled") == F.lit(False)) & (F.col("Diverted") == F.lit(False)) & F.col("ArrDelay").isNotNull()
    )
    return (
        completed.groupBy(F.col("Airline").alias("airline"))
        .agg(
            F.count(F.lit(1)).alias("completed_flights"),
            F.count_if(F.col("ArrDelay") <= max_delay).alias("on_time_flights"),
        )
        .withColumn("on_time_share", F.col("on_time_flights") / F.col("completed_flights"))
    )


def top_cancellation_airport_days(flights: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` airport-days with the most cancellations (ties by date, then origin)."""
    days = (
        flights.filter(F.col("FlightDate").isNotNull())
        .groupBy(F.col("FlightDate").alias("flight_date"), F.col("Origin").alias("origin"))
        .agg(F.count(F.lit(1)).alias("flights"), F.count_if(F.coalesce("Cancelled", F.lit(False))).alias("cancelled_flights"))
    )
    order = [F.col("cancelled_flights").desc(), F.col("flight_date").asc(), F.col("origin").asc()]
    return top_k(days, order, k, rank_col="rank").select(
        "rank", "flight_date", "origin", "flights", "cancelled_flights"
    )


def airline_market_share_by_origin(flights: DataFrame) -> DataFrame:
    """Each airline's share of all departures at each origin airport.

    Counts per (origin, airline) first; the per-origin total is then a window
    over those few rows per origin, not over the flights.
    """
    counts = flights.groupBy(F.col("Origin").alias("origin"), F.col("Airline").alias("airline")).agg(
        F.count(F.lit(1)).alias("flights")
    )
    total = F.sum("flights").over(Window.partitionBy("origin"))
    return counts.withColumn("share", F.col("flights") / total)


def delay_carried_to_next_flight(flights: DataFrame, late_minutes: int = 15) -> DataFrame:
    """Per airport, how often an aircraft that arrives late also leaves late on its next flight.

    The next flight has the same tail number and date and the next greater
    scheduled time; it forms a turnaround only if it leaves from where the first arrived.
    """
    flown = flights.filter("NOT Cancelled AND NOT coalesce(Diverted, false)").dropna(subset=["FlightDate", "Tail_Number"])
    day = ["Tail_Number", "FlightDate"]
    # Dealt by aircraft and day first, so copies are dropped where the days are put in order and no
    # task keeps all rows of the part of the table that it reads.
    flown = flown.select(*FLIGHT_COLUMNS).repartition(*day).distinct()
    later = Window.partitionBy(*day).orderBy("CRSDepTime").rangeBetween(1, Window.unboundedFollowing)
    first = flown.select(*day, F.col("Dest").alias("airport"), "ArrDelay", F.min("CRSDepTime").over(later).alias("CRSDepTime"))
    following = flown.select(*day, "CRSDepTime", F.col("Origin").alias("airport"), "DepDelay")
    late = F.coalesce(F.col("ArrDelay") > late_minutes, F.lit(False))
    carried = late & F.coalesce(F.col("DepDelay") > late_minutes, F.lit(False))
    counts = first.join(following, [*day, "CRSDepTime", "airport"]).groupBy("airport").agg(
        F.count("*").alias("turnarounds"),
        F.count_if(late).alias("late_arrivals"),
        F.count_if(carried).alias("carried_delays"),
    )
    return counts.withColumn("carried_share", F.try_divide("carried_delays", "late_arrivals"))


def repeated_flight_rows(flights: DataFrame) -> DataFrame:
    """Row values delivered more than once, with their number of copies (NULL equals NULL).

    Rows are counted by a 64-bit hash first, so only rows whose hash repeats
    are shuffled whole; grouping those by value tells apart rows that merely
    share a hash. The repeated hashes are stored, so Spark joins by their real
    size and not by an estimate that grows with the whole table.
    """
    hashed = flights.select(*FLIGHT_COLUMNS).withColumn("_hash", F.xxhash64(*FLIGHT_COLUMNS))
    again = stored(hashed.groupBy("_hash").count().filter("count > 1").select("_hash"), "repeated_hashes")
    return (
        hashed.join(again, "_hash", "left_semi").groupBy(*FLIGHT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def city_name_variants(flights: DataFrame) -> DataFrame:
    """City names that differ only in case or surrounding white space, with their occurrences.

    Values are counted first, so the window over a normalised name sees one
    row per distinct spelling.
    """
    values = flights.select(F.col("OriginCityName").alias("variant")).unionAll(
        flights.select(F.col("DestCityName").alias("variant"))
    )
    counted = (
        values.filter(F.col("variant").isNotNull())
        .groupBy("variant")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .withColumn("normalized_name", normalize_name("variant"))
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normalized_name"))
    return (
        counted.withColumn("_spellings", spellings)
        .filter(F.col("_spellings") >= 2)
        .select("normalized_name", "variant", "occurrences")
    )


def departure_delay_by_hour(flights: DataFrame) -> DataFrame:
    """Mean departure delay per airline and scheduled departure hour."""
    return (
        flights.filter(F.col("DepDelay").isNotNull())
        .groupBy(F.col("Airline").alias("airline"), F.floor(F.col("CRSDepTime") / 100).cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("departures"), F.avg("DepDelay").alias("avg_dep_delay"))
    )


def tail_utilization(flights: DataFrame) -> DataFrame:
    """Per aircraft: flights flown, active days, first and last flight date."""
    return (
        flights.filter(F.col("Tail_Number").isNotNull() & (F.col("Cancelled") == F.lit(False)))
        .groupBy(F.col("Tail_Number").alias("tail_number"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_distinct("FlightDate").alias("active_days"),
            F.min("FlightDate").alias("first_date"),
            F.max("FlightDate").alias("last_date"),
        )
    )


def busiest_routes(flights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` directed airport pairs with the most flights."""
    routes = flights.groupBy(F.col("Origin").alias("origin"), F.col("Dest").alias("dest")).agg(
        F.count(F.lit(1)).alias("flights")
    )
    order = [F.col("flights").desc(), F.col("origin").asc(), F.col("dest").asc()]
    return top_k(routes, order, k, rank_col="rank").select("rank", "origin", "dest", "flights")


def airline_pair_cooccurrence_flights(flights: DataFrame) -> DataFrame:
    """Airline pair co-occurrence over (FlightDate, Origin) groups of the flights table."""
    return pair_cooccurrence(flights, ["FlightDate", "Origin"], "Airline")


def monthly_airline_pair_cooccurrence(flights: DataFrame) -> DataFrame:
    """Airline pair co-occurrence kept apart per calendar month of the flight date."""
    dated = (
        flights.filter(F.col("FlightDate").isNotNull())
        .withColumn("year", F.year("FlightDate"))
        .withColumn("month", F.month("FlightDate"))
    )
    return pair_cooccurrence(dated, ["year", "month", "FlightDate", "Origin"], "Airline", by=["year", "month"])


# Reference SQL (DuckDB) for the reports above, over a view ``flights``.
MOST_CANCELLED_AIRLINE_SQL = """
SELECT Airline AS airline, count(*) AS cancelled_flights
FROM flights WHERE Cancelled AND Month = 9
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 1"""

MOST_CANCELLED_AIRLINE_IN_YEAR_SQL = """
SELECT Airline AS airline, count(*) AS cancelled_flights
FROM flights WHERE Cancelled AND Month = 9 AND year(FlightDate) = 2021
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 1"""

DIVERTED_FLIGHT_COUNT_SQL = """
SELECT count(*) AS diverted_flights FROM flights
WHERE FlightDate BETWEEN DATE '2021-11-20' AND DATE '2021-11-30' AND Diverted"""

ROUTE_AVG_AIRTIME_SQL = """
SELECT avg(AirTime) AS avg_airtime FROM flights
WHERE OriginCityName = 'Nashville, TN' AND DestCityName = 'Chicago, IL'"""

MISSING_DEPARTURE_DATES_SQL = """
SELECT count(*) AS missing_dates FROM (SELECT DISTINCT FlightDate FROM flights WHERE DepTime IS NULL)"""

FLIGHT_SUMMARY_REPORT_SQL = f"""
SELECT (SELECT airline FROM ({MOST_CANCELLED_AIRLINE_SQL})) AS airline,
       ({DIVERTED_FLIGHT_COUNT_SQL}) AS diverted_flights,
       ({ROUTE_AVG_AIRTIME_SQL}) AS avg_airtime,
       ({MISSING_DEPARTURE_DATES_SQL}) AS missing_dates"""

MONTHLY_AIRLINE_CANCELLATION_RATE_SQL = """
SELECT CAST(year(FlightDate) AS INTEGER) AS year, CAST(month(FlightDate) AS INTEGER) AS month, Airline AS airline,
       count(*) AS flights, count(*) FILTER (WHERE Cancelled) AS cancelled_flights,
       (count(*) FILTER (WHERE Cancelled)) / count(*) AS cancel_share
FROM flights WHERE FlightDate IS NOT NULL GROUP BY 1, 2, 3"""

DIVERTED_FLIGHTS_BY_DATE_SQL = """
SELECT FlightDate AS flight_date, count(*) AS flights, count(*) FILTER (WHERE Diverted) AS diverted_flights
FROM flights WHERE FlightDate IS NOT NULL GROUP BY 1"""

MISSING_DEPARTURE_BY_DATE_SQL = """
SELECT FlightDate AS flight_date, count(*) AS missing_departures,
       count(*) FILTER (WHERE Cancelled) AS cancelled_among_them
FROM flights WHERE DepTime IS NULL GROUP BY 1"""

ROUTE_AIRTIME_STATS_SQL = """
SELECT OriginCityName AS origin_city, DestCityName AS dest_city, count(*) AS flights,
       count(AirTime) AS airtime_flights, avg(AirTime) AS avg_airtime,
       min(AirTime) AS min_airtime, max(AirTime) AS max_airtime
FROM flights GROUP BY 1, 2"""

AIRPORT_ROUTE_AIRTIME_SQL = """
SELECT Origin AS origin, Dest AS dest, count(*) AS flights,
       count(*) FILTER (WHERE Cancelled) AS cancelled_flights,
       avg(AirTime) AS avg_airtime, avg(Distance) AS avg_distance
FROM flights GROUP BY 1, 2"""

AIRLINE_ON_TIME_RATE_SQL = """
SELECT Airline AS airline, count(*) AS completed_flights,
       count(*) FILTER (WHERE ArrDelay <= 15) AS on_time_flights,
       (count(*) FILTER (WHERE ArrDelay <= 15)) / count(*) AS on_time_share
FROM flights WHERE Cancelled = false AND Diverted = false AND ArrDelay IS NOT NULL GROUP BY 1"""

TOP_CANCELLATION_AIRPORT_DAYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY cancelled_flights DESC, flight_date, origin) AS INTEGER) AS rank,
       flight_date, origin, flights, cancelled_flights
FROM (
    SELECT FlightDate AS flight_date, Origin AS origin, count(*) AS flights,
           count(*) FILTER (WHERE Cancelled) AS cancelled_flights
    FROM flights WHERE FlightDate IS NOT NULL GROUP BY 1, 2
)
ORDER BY rank LIMIT 20"""

AIRLINE_MARKET_SHARE_BY_ORIGIN_SQL = """
SELECT origin, airline, flights, flights / sum(flights) OVER (PARTITION BY origin) AS share
FROM (SELECT Origin AS origin, Airline AS airline, count(*) AS flights FROM flights GROUP BY 1, 2)"""

REPEATED_FLIGHT_ROWS_SQL = """
SELECT FlightDate, Month, Airline, Origin, OriginCityName, Dest, DestCityName, Cancelled, Diverted,
       CRSDepTime, DepTime, DepDelay, ArrTime, ArrDelay, AirTime, Distance,
       Flight_Number_Operating_Airline, Tail_Number, count(*) AS copies
FROM flights GROUP BY ALL HAVING count(*) >= 2"""

CITY_NAME_VARIANTS_SQL = r"""
WITH v AS (
    SELECT variant, count(*) AS occurrences,
           lower(regexp_replace(variant, '^\s+|\s+$', '', 'g')) AS normalized_name
    FROM (SELECT OriginCityName AS variant FROM flights UNION ALL SELECT DestCityName FROM flights)
    WHERE variant IS NOT NULL GROUP BY 1
)
SELECT normalized_name, variant, occurrences FROM v
WHERE normalized_name IN (SELECT normalized_name FROM v GROUP BY 1 HAVING count(*) >= 2)"""

DEPARTURE_DELAY_BY_HOUR_SQL = """
SELECT Airline AS airline, CAST(floor(CRSDepTime / 100) AS INTEGER) AS hour,
       count(*) AS departures, avg(DepDelay) AS avg_dep_delay
FROM flights WHERE DepDelay IS NOT NULL GROUP BY 1, 2"""

TAIL_UTILIZATION_SQL = """
SELECT Tail_Number AS tail_number, count(*) AS flights, count(DISTINCT FlightDate) AS active_days,
       min(FlightDate) AS first_date, max(FlightDate) AS last_date
FROM flights WHERE Tail_Number IS NOT NULL AND Cancelled = false GROUP BY 1"""

BUSIEST_ROUTES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY flights DESC, origin, dest) AS INTEGER) AS rank, origin, dest, flights
FROM (SELECT Origin AS origin, Dest AS dest, count(*) AS flights FROM flights GROUP BY 1, 2)
ORDER BY rank LIMIT 10"""

AIRLINE_PAIR_COOCCURRENCE_FLIGHTS_SQL = """
WITH c AS (SELECT FlightDate, Origin, Airline, count(*) AS n FROM flights GROUP BY 1, 2, 3)
SELECT a.Airline AS airline_a, b.Airline AS airline_b, CAST(sum(least(a.n, b.n)) AS BIGINT) AS pair_count
FROM c a JOIN c b
  ON a.FlightDate IS NOT DISTINCT FROM b.FlightDate AND a.Origin = b.Origin AND a.Airline < b.Airline
GROUP BY 1, 2"""

MONTHLY_AIRLINE_PAIR_COOCCURRENCE_SQL = """
WITH c AS (
    SELECT FlightDate, Origin, Airline, count(*) AS n FROM flights
    WHERE FlightDate IS NOT NULL GROUP BY 1, 2, 3
)
SELECT CAST(year(a.FlightDate) AS INTEGER) AS year, CAST(month(a.FlightDate) AS INTEGER) AS month,
       a.Airline AS airline_a, b.Airline AS airline_b, CAST(sum(least(a.n, b.n)) AS BIGINT) AS pair_count
FROM c a JOIN c b ON a.FlightDate = b.FlightDate AND a.Origin = b.Origin AND a.Airline < b.Airline
GROUP BY 1, 2, 3, 4"""

DELAY_CARRIED_TO_NEXT_FLIGHT_SQL = """
WITH f AS (SELECT DISTINCT * FROM flights
  WHERE NOT Cancelled AND NOT coalesce(Diverted, false) AND FlightDate IS NOT NULL AND Tail_Number IS NOT NULL),
t AS (SELECT a.*, (SELECT min(b.CRSDepTime) FROM f b WHERE b.Tail_Number = a.Tail_Number
        AND b.FlightDate = a.FlightDate AND b.CRSDepTime > a.CRSDepTime) AS next_time FROM f a)
SELECT t.Dest AS airport, count(*) AS turnarounds, count(*) FILTER (WHERE t.ArrDelay > 15) AS late_arrivals,
       count(*) FILTER (WHERE t.ArrDelay > 15 AND n.DepDelay > 15) AS carried_delays,
       count(*) FILTER (WHERE t.ArrDelay > 15 AND n.DepDelay > 15)
         / nullif(count(*) FILTER (WHERE t.ArrDelay > 15), 0) AS carried_share
FROM t JOIN f n ON n.Tail_Number = t.Tail_Number AND n.FlightDate = t.FlightDate
  AND n.CRSDepTime = t.next_time AND n.Origin = t.Dest
GROUP BY 1"""
