"""Which airline pairs' co-occurrence counts changed with each log delivery.

The store keeps line counts per airport-day and airline, by flight date and delivery. A
delivery mostly names a few dates, so only their counts are read; late lines reach back to
their own date. Every delivery has partitions of its own, and its changes follow from all
deliveries up to it. So a delivery that is repeated after a stop writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.values import date_in_name, is_valid_iso_date
from contrail.operators.cooccurrence import weighted_group_pairs
from contrail.operators.log_lines import parse_flight_lines
from contrail.sources.tables import read_written
from contrail.sources.writers import write_partitioned

AIRPORT_DAY = ["flight_date", "origin"]
COUNTS = "flight_date string, origin string, airline string, n bigint, dates string, delivery_date date"
CHANGES = "airline_a string, airline_b string, added bigint, delivery_date date"
OTHER_DATES = "other"  # the part of the store for dates that are no days


def counts_by_delivery(lines: DataFrame) -> DataFrame:
    """Lines per delivery date, airport-day and airline, and the part of the store they belong to."""
    rows = parse_flight_lines(lines, on_short="drop", keep=["source_file"])
    counts = rows.groupBy(date_in_name("source_file").alias("delivery_date"), *AIRPORT_DAY, "airline").agg(F.count("*").alias("n"))
    return counts.withColumn("dates", F.when(is_valid_iso_date("flight_date"), F.col("flight_date")).otherwise(OTHER_DATES))


def pair_increases(counts: DataFrame) -> DataFrame:
    """``delivery_date, airline_a, airline_b, added`` from the counts of whole airport-days."""
    # An airport-day has as many deliveries as files name it: the day's own and a few late ones.
    dates = counts.groupBy(*AIRPORT_DAY).agg(F.collect_set("delivery_date").alias("deliveries"))
    later = F.filter("deliveries", lambda d: d >= F.col("delivery_date"))
    known = counts.join(dates, AIRPORT_DAY).select(*AIRPORT_DAY, "airline", "n", F.col("delivery_date").alias("delivered"), F.explode(later).alias("delivery_date"))
    earlier = F.when(F.col("delivered") < F.col("delivery_date"), F.col("n")).otherwise(0)
    group = [*AIRPORT_DAY, "delivery_date"]
    known = known.groupBy(*group, "airline").agg(F.sum("n").alias("n"), F.sum(earlier).alias("before"))
    # Each pair's weight after a delivery less its weight before: sums only, so no task sorts the pairs.
    after = weighted_group_pairs(known, group, "airline")
    before = weighted_group_pairs(known.filter("before > 0"), group, "airline", count_col="before")
    weights = after.unionByName(before.withColumn("weight", -F.col("weight")))
    return weights.groupBy("delivery_date", "airline_a", "airline_b").agg(F.sum("weight").alias("added")).filter("added > 0")


def add_log_delivery(lines: DataFrame, store: str) -> None:
    """Stores the counts of one or more deliveries and publishes the pairs that they change."""
    spark, store = lines.sparkSession, store.rstrip("/")
    write_partitioned(counts_by_delivery(lines), f"{store}/counts", ["dates", "delivery_date"])
    deliveries = lines.select(date_in_name("source_file").alias("d")).distinct()
    # Short lists, bounded by the calendar.
    new = [row.d for row in deliveries.collect() if row.d]
    if not new:
        return
    counts = read_written(spark, f"{store}/counts", COUNTS)
    touched = [row.dates for row in counts.filter(F.col("delivery_date").isin(new)).select("dates").distinct().collect()]
    own = counts.filter(F.col("dates").isin(touched) & (F.col("delivery_date") <= max(new)))
    changes = pair_increases(own).filter(F.col("delivery_date").isin(new))
    write_partitioned(changes, f"{store}/changes", ["delivery_date"])


def read_pair_changes(spark: SparkSession, store: str) -> DataFrame:
    """``delivery_date, airline_a, airline_b, pair_count, added``: every change with the count after it."""
    changes = read_written(spark, f"{store.rstrip('/')}/changes", CHANGES)
    so_far = Window.partitionBy("airline_a", "airline_b").orderBy("delivery_date")
    return changes.select("delivery_date", "airline_a", "airline_b", F.sum("added").over(so_far).alias("pair_count"), "added")


# Reference SQL (DuckDB) over a view ``flight_log``.
AIRLINE_PAIR_CHANGES_BY_DELIVERY_SQL = r"""
WITH lines AS (
    SELECT CAST(regexp_extract(source_file, '\d{4}-\d{2}-\d{2}') AS DATE) AS d, string_split(regexp_replace(line, '\r$', ''), ',') AS f
    FROM flight_log),
counts AS (
    SELECT u.d, f[1] AS day, f[3] AS origin, f[2] AS airline, count(*) AS n
    FROM (SELECT DISTINCT d FROM lines) u JOIN lines l ON l.d <= u.d WHERE len(f) >= 3 GROUP BY ALL),
pairs AS (
    SELECT a.d, a.airline AS airline_a, b.airline AS airline_b, CAST(sum(least(a.n, b.n)) AS BIGINT) AS pair_count
    FROM counts a JOIN counts b ON a.d = b.d AND a.day = b.day AND a.origin = b.origin AND a.airline < b.airline GROUP BY ALL)
SELECT d AS delivery_date, airline_a, airline_b, pair_count, added FROM (
    SELECT *, pair_count - lag(pair_count, 1, 0) OVER (PARTITION BY airline_a, airline_b ORDER BY d) AS added FROM pairs)
WHERE added > 0"""
