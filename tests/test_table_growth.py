"""Plans that stay cheap as tables grow: what is shuffled whole, and what one task has to hold."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from test_plans import plan_text

from contrail.operators.history import row_history
from contrail.plans.flight_reports import delay_carried_to_next_flight, repeated_flight_rows
from contrail.plans.pair_changes import pair_increases
from contrail.sources.schemas import CORRECTIONS_SCHEMA, FLIGHTS_SCHEMA


@pytest.fixture
def low_broadcast_limit(spark):
    """Makes small tables count as large ones."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def flights(spark, path, n=40_000):
    """Made-up flights, all different but the first three, which come twice."""
    ids = spark.range(n).unionAll(spark.range(3))
    values = {"string": F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 12), "date": F.lit(dt.date(2021, 9, 1)), "boolean": F.lit(False)}
    ids.select(*[values.get(f.dataType.simpleString(), F.col("id")).cast(f.dataType).alias(f.name) for f in FLIGHTS_SCHEMA]).write.parquet(path)
    return spark.read.schema(FLIGHTS_SCHEMA).parquet(path)


def test_repeated_rows_are_found_without_shuffling_all_rows(spark, tmp_path, low_broadcast_limit):
    found = repeated_flight_rows(flights(spark, f"{tmp_path}/flights"))
    assert "SortMergeJoin" not in plan_text(found)
    assert sorted((r.CRSDepTime, r.copies) for r in found.collect()) == [(0, 2), (1, 2), (2, 2)]


def test_turnarounds_drop_copies_within_an_aircrafts_day(spark, tmp_path):
    text = plan_text(delay_carried_to_next_flight(flights(spark, f"{tmp_path}/flights", 10)))
    dealt = re.findall(r"hashpartitioning\((\w+)#\d+, (\w+)#\d+, (\w+)", text)
    assert dealt and all({"Tail_Number", "FlightDate"} <= {a, b} and c in ("8", "CRSDepTime") for a, b, c in dealt), dealt


def test_pair_increases_are_sums(spark):
    # Made-up counts: the second delivery brings a late line of A and one of a new airline.
    days = [dt.date(2021, 11, 2), dt.date(2021, 11, 5)]
    rows = [("2021-11-01", "XXA", "A", 1, days[0]), ("2021-11-01", "XXA", "B", 3, days[0]), ("2021-11-01", "XXA", "A", 1, days[1]), ("2021-11-01", "XXA", "C", 1, days[1])]
    found = pair_increases(spark.createDataFrame(rows, "flight_date string, origin string, airline string, n long, delivery_date date"))
    assert "Window" not in plan_text(found)
    expected = [(days[0], "A", "B", 1), (days[1], "A", "B", 1), (days[1], "A", "C", 1), (days[1], "B", "C", 1)]
    assert sorted(map(tuple, found.select("delivery_date", "airline_a", "airline_b", "added").collect())) == expected


def test_history_leaves_unrevised_rows_where_they_are(spark, tmp_path, low_broadcast_limit):
    rows = flights(spark, f"{tmp_path}/flights")
    # Made-up revisions of flights that don't exist; their keys are above the limit, hashes of them are not.
    text = F.sha2(F.concat(F.lit("other"), F.col("id").cast("string")), 256)
    named = {"correction_id": F.col("id"), "revised_at": F.lit(dt.datetime(2021, 10, 1)), "FlightDate": F.lit(dt.date(2021, 9, 1)), "Airline": text, "Origin": text}
    revisions = spark.range(2000).select(*[named.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in CORRECTIONS_SCHEMA])
    history = row_history(rows, revisions)
    assert "BroadcastHashJoin LeftAnti" in plan_text(history)
    assert history.filter("valid_from IS NULL AND valid_to IS NULL").count() == history.count() == 40_003
