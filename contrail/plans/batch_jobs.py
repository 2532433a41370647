"""Whole batch jobs: the daily report, the partitioned table writer, the risk model and heavy pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.model import fit_risk_model, risk_features, score_flights
from contrail.operators.ranking import top_k
from contrail.operators.sketches import heavy_hitters
from contrail.plans.csv_ingest import ingest_flight_csv
from contrail.plans.flight_reports import flight_summary_report
from contrail.plans.log_reports import airport_day_airline_pairs, first_ten_airline_pairs
from contrail.sources.schemas import FLIGHT_KEY
from contrail.sources.tables import read_written
from contrail.sources.writers import write_partitioned


def flight_answers_report(log_lines: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """The whole report as rows: the first ten airline pairs, then the four flight answers.

    Columns ``section``, ``position``, ``name``, ``value`` (text, as printed).
    """
    pairs = first_ten_airline_pairs(log_lines).select(
        F.lit("airline_pairs").alias("section"),
        F.col("list_position").alias("position"),
        F.format_string("(%s, %s)", "airline_a", "airline_b").alias("name"),
        F.col("pair_count").cast("string").alias("value"),
    )
    answers = flight_summary_report(ingest_flight_csv(csv_lines)).select(
        F.inline(
            F.array(
                F.struct(F.lit(1).alias("position"), F.lit("most_cancelled_airline").alias("name"), F.col("airline").alias("value")),
                F.struct(F.lit(2).alias("position"), F.lit("diverted_flights").alias("name"), F.col("diverted_flights").cast("string").alias("value")),
                F.struct(F.lit(3).alias("position"), F.lit("avg_airtime").alias("name"), F.col("avg_airtime").cast("string").alias("value")),
                F.struct(F.lit(4).alias("position"), F.lit("missing_dates").alias("name"), F.col("missing_dates").cast("string").alias("value")),
            )
        )
    ).select(F.lit("flight_answers").alias("section"), "position", "name", "value")
    return pairs.unionByName(answers)


def write_flights_partitioned(flights: DataFrame, out_path: str) -> DataFrame:
    """Writes flights partitioned by year and month of the date; returns rows per written partition.

    Dynamic partition overwrite: a rerun replaces the partitions it writes.
    Rows with a NULL date go to the default (NULL) partition. The returned
    counts are read back from the written folder.
    """
    # Partition columns get their own names: Spark resolves names without
    # regard to case, and the table already has a ``Month`` column.
    dated = flights.withColumn("flight_year", F.year("FlightDate")).withColumn("flight_month", F.month("FlightDate"))
    write_partitioned(dated, out_path, ["flight_year", "flight_month"])
    return written_partition_counts(read_written(flights.sparkSession, out_path, dated.schema))


def written_partition_counts(written: DataFrame) -> DataFrame:
    return written.groupBy(
        F.col("flight_year").cast("int").alias("year"), F.col("flight_month").cast("int").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def cancellation_risk_model(flights: DataFrame, holdout: float = 0.2, seed: int = 7) -> DataFrame:
    """Fits the cancellation model on a random sample and scores every flight.

    Returns the flight key, destination, the actual ``Cancelled``, the modelled
    ``cancel_probability`` and ``sample`` ('train' or 'holdout'), so that the
    held-out rows measure the model. Without flights to learn from there are no rows.

    A hash of the flight decides its sample, so nothing is sorted to draw it, and
    rows of one flight are never on both sides.
    """
    drawn = F.pmod(F.xxhash64(F.lit(seed), *FLIGHT_KEY, "Dest", "CRSDepTime"), F.lit(1_000_000)) < holdout * 1_000_000
    features = risk_features(flights).withColumn("sample", F.when(drawn, "holdout").otherwise("train"))
    train = features.filter("sample = 'train'")
    keep = [*FLIGHT_KEY, "Dest", "Cancelled", "cancel_probability", "sample"]
    if train.isEmpty():
        return train.withColumn("cancel_probability", F.lit(0.0)).select(*keep)
    return score_flights(fit_risk_model(train), features).select(*keep)


def approx_top_airline_pairs(log_lines: DataFrame, capacity: int = 64, k: int = 20) -> DataFrame:
    """The heaviest airline pairs by co-occurrence from a bounded Misra-Gries summary.

    ``estimate`` is a lower bound of the pair's count and ``max_error`` bounds
    the shortfall. Every pair heavier than a ``1/(capacity+1)`` share of all
    pair weight is kept.
    """
    weights = airport_day_airline_pairs(log_lines)
    summary = heavy_hitters(weights, ["airline_a", "airline_b"], "weight", capacity=capacity)
    order = [F.col("estimate").desc(), F.col("airline_a").asc(), F.col("airline_b").asc()]
    return top_k(summary, order, k, rank_col="rank").select("rank", "airline_a", "airline_b", "estimate", "max_error")


# Reference SQL (DuckDB) over a view ``flights``: rows per year and month of the date.
WRITE_FLIGHTS_PARTITIONED_SQL = """
SELECT CAST(year(FlightDate) AS INTEGER) AS year, CAST(month(FlightDate) AS INTEGER) AS month, count(*) AS row_count
FROM flights GROUP BY 1, 2"""
