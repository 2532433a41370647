"""The four flight answers kept current from small partial results of every delivered CSV file.

A file leaves one row per airline and range of days in the store: counts, a sum,
and a bitmap of the days on which a departure time is missing. Such rows add up
to the answers over any set of files, so a new delivery is the only thing
read. A file that is delivered again replaces its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.flight_csv import parse_flight_csv
from contrail.plans.csv_ingest import CSV_PARSED
from contrail.sources.tables import read_if_present
from contrail.sources.writers import write_partitioned


def _count(condition: Column) -> Column:
    return F.count_if(F.coalesce(condition, F.lit(False)))


def partial_answers(lines: DataFrame, month: int = 9, start: str = "2021-11-20", end: str = "2021-11-30",
                    origin_city: str = "Nashville, TN", dest_city: str = "Chicago, IL") -> DataFrame:
    """Rows per file that add up to the four answers; a file without flights has one row of zeros."""
    flights = parse_flight_csv(lines).filter("reason IS NULL")
    day = F.unix_date("FlightDate").cast("long")
    on_route = (F.col("OriginCityName") == origin_city) & (F.col("DestCityName") == dest_city)
    undated = F.col("FlightDate").isNull()
    parts = flights.groupBy("source_file", "Airline", F.call_function("bitmap_bucket_number", day).alias("days_from")).agg(
        F.count("*").alias("flights"),
        _count(F.col("Cancelled") & (F.col("Month") == month)).alias("cancelled"),
        _count(F.col("Diverted") & F.col("FlightDate").between(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("diverted"),
        F.coalesce(F.sum(F.when(on_route, F.col("AirTime"))), F.lit(0.0)).alias("airtime"),
        F.count(F.when(on_route, F.col("AirTime"))).alias("timed"),
        F.bool_or(undated & F.col("DepTime").isNull()).alias("missing_undated"),
        F.bitmap_construct_agg(F.when(F.col("DepTime").isNull(), F.bitmap_bit_position(day))).alias("missing_days"),
    )
    files = lines.select("source_file").distinct()
    return files.join(parts, "source_file", "left").na.fill(0, ["flights", "cancelled", "diverted", "timed"]).na.fill(0.0, ["airtime"])


def add_delivery(lines: DataFrame, store: str) -> None:
    """Stores the partial results of the files in ``lines``, in place of earlier ones of the same files."""
    write_partitioned(partial_answers(lines), f"{store.rstrip('/')}/parts", ["source_file"])


def stored_files(spark: SparkSession, store: str) -> DataFrame:
    """``source_file`` of every file that the store knows."""
    parts = read_if_present(spark, f"{store.rstrip('/')}/parts")
    none = spark.createDataFrame([], "source_file string")
    return none if parts is None else parts.select(F.col("source_file").cast("string")).distinct()


def answers_by_delivery(spark: SparkSession, store: str) -> DataFrame:
    """Per delivery month its new flights and the answers over everything delivered up to then."""
    parts = read_if_present(spark, f"{store.rstrip('/')}/parts")
    if parts is None:
        columns = "delivery_month string, new_flights bigint, airline string, diverted_flights bigint, avg_airtime double, missing_dates bigint"
        return spark.createDataFrame([], columns)
    parts = parts.withColumn("month", F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1))
    # A short list, bounded by the calendar.
    months = F.array(*[F.lit(row.month) for row in parts.select("month").distinct().collect()])
    later = F.filter(months, lambda m: m >= F.col("month"))
    known = parts.withColumn("delivery_month", F.explode(later))
    per_airline = known.groupBy("delivery_month", "Airline").agg(
        F.sum(F.when(F.col("month") == F.col("delivery_month"), F.col("flights")).otherwise(0)).alias("new_flights"),
        *[F.sum(c).alias(c) for c in ("cancelled", "diverted", "airtime", "timed")],
        F.max(F.coalesce(F.col("missing_undated"), F.lit(False)).cast("int")).alias("missing_undated"),
    )
    rank = F.struct(-F.col("cancelled"), F.col("Airline").isNull(), F.col("Airline").alias("airline"))
    totals = per_airline.groupBy("delivery_month").agg(
        F.sum("new_flights").alias("new_flights"),
        F.min(F.when(F.col("cancelled") > 0, rank))["airline"].alias("airline"),
        F.sum("diverted").alias("diverted_flights"),
        F.try_divide(F.sum("airtime"), F.sum("timed")).alias("avg_airtime"),
        F.max("missing_undated").alias("undated"),
    )
    days = known.filter("missing_days IS NOT NULL").groupBy("delivery_month", "days_from").agg(F.bitmap_or_agg("missing_days").alias("days"))
    days = days.groupBy("delivery_month").agg(F.sum(F.bitmap_count("days")).alias("dated"))
    return totals.join(days, "delivery_month", "left").select(
        "delivery_month", "new_flights", "airline", "diverted_flights", "avg_airtime",
        (F.coalesce("dated", F.lit(0)) + F.col("undated")).alias("missing_dates"),
    )


# Reference SQL (DuckDB) over a view ``flight_csv_lines``.
FLIGHT_ANSWERS_BY_DELIVERY_SQL = f"""{CSV_PARSED},
flights AS (SELECT *, regexp_extract(source_file, '\\d{{4}}-\\d{{2}}') AS m FROM parsed WHERE reason IS NULL),
months AS (SELECT DISTINCT regexp_extract(source_file, '\\d{{4}}-\\d{{2}}') AS d FROM flight_csv_lines),
known AS (SELECT d, f.* FROM months LEFT JOIN flights f ON f.m <= d),
cancelled AS (SELECT d, Airline, count(*) AS n FROM known WHERE Cancelled AND Month = 9 GROUP BY 1, 2),
most AS (SELECT d, Airline FROM cancelled QUALIFY row_number() OVER (PARTITION BY d ORDER BY n DESC, Airline ASC NULLS LAST) = 1)
SELECT k.d AS delivery_month, count(*) FILTER (WHERE m = k.d) AS new_flights, any_value(most.Airline) AS airline,
       count(*) FILTER (WHERE Diverted AND FlightDate BETWEEN DATE '2021-11-20' AND DATE '2021-11-30') AS diverted_flights,
       avg(AirTime) FILTER (WHERE OriginCityName = 'Nashville, TN' AND DestCityName = 'Chicago, IL') AS avg_airtime,
       count(DISTINCT coalesce(FlightDate, DATE '0001-01-01')) FILTER (WHERE m IS NOT NULL AND DepTime IS NULL) AS missing_dates
FROM known k LEFT JOIN most ON most.d = k.d GROUP BY 1"""
