"""Jobs with no reference SQL, checked against brute force, exact round trips or held-out accuracy."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail import jobs
from contrail.operators import model
from contrail.operators.graph import airport_nodes, flown_edges, pagerank
from contrail.operators.ranking import global_row_number, top_k
from contrail.operators.sketches import heavy_hitters
from contrail.plans import batch_jobs, connections, csv_ingest, flight_reports, log_reports, network
from contrail.session import work_path
from contrail.sources.tables import read_flight_csv_lines, read_flight_log, read_flights


@pytest.fixture(scope="module")
def flights(spark, small_folder):
    return read_flights(spark, small_folder)


def test_global_row_number_is_contiguous_across_partitions(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("v")).repartition(7)
    ranked = global_row_number(df, [F.col("v").desc()], "r").collect()
    got = sorted((r.r, r.v) for r in ranked)
    assert [r for r, _ in got] == list(range(1, 1001))
    assert [v for _, v in got] == sorted((r.v for r in ranked), reverse=True)


def test_top_k_numbers_rows(spark):
    df = spark.range(50).select((F.col("id") % 10).alias("g"), "id")
    rows = top_k(df, [F.col("g").desc(), F.col("id").asc()], 3, "rank").collect()
    assert [(r.rank, r.g, r.id) for r in rows] == [(1, 9, 9), (2, 9, 19), (3, 9, 29)]


def test_approx_distinct_routes_within_five_percent(flights):
    exact = {r.Airline: r.n for r in flights.groupBy("Airline").agg(F.count_distinct("Origin", "Dest").alias("n")).collect()}
    est = {r.airline: r.distinct_routes for r in flight_reports.approx_distinct_routes_per_airline(flights).collect()}
    assert set(est) == set(exact)
    for airline, n in exact.items():
        assert abs(est[airline] - n) <= 0.05 * n


def test_approx_missing_dates(flights, spark):
    exact = flight_reports.missing_departure_dates(flights).first().missing_dates
    est = flight_reports.approx_missing_departure_dates(flights).first().missing_dates
    assert abs(est - exact) <= 0.05 * exact
    none_missing = flights.filter(F.col("DepTime").isNotNull())
    assert flight_reports.approx_missing_departure_dates(none_missing).first().missing_dates == 0


def test_approx_quantiles_are_values_of_the_right_rank(flights):
    values = defaultdict(list)
    for r in flights.filter(F.col("AirTime").isNotNull()).select("Origin", "Dest", "AirTime").collect():
        values[(r.Origin, r.Dest)].append(r.AirTime)
    result = flight_reports.approx_airtime_quantiles_by_route(flights).collect()
    assert len(result) == len(values)
    for r in result:
        xs = sorted(values[(r.origin, r.dest)])
        n = len(xs)
        assert r.n_airtime == n
        for q, got in ((0.5, r.median_airtime), (0.9, r.p90_airtime)):
            assert got in xs
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            lo, hi = xs.index(got) + 1, n - xs[::-1].index(got)
            assert lo - slack <= target <= hi + slack


def test_pagerank_matches_a_dense_solve(flights):
    nodes = [r.node for r in airport_nodes(flights).collect()]
    index = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for r in flown_edges(flights).collect():
        m[index[r.dst], index[r.src]] += r.weight
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    m[:, dangling] = 1.0 / n
    google = 0.85 * m + 0.15 / n
    rank = np.linalg.solve(np.eye(n) - google + np.ones((n, n)) / n, np.ones(n) / n)
    got = {r.airport: r.rank for r in network.airport_route_pagerank(flights).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for a, i in index.items():
        assert abs(got[a] - rank[i]) < 1e-8


def test_pagerank_of_networks_that_mix_slowly(spark):
    # Two cities that only exchange flights, a loop of three, a dead end, and edges without an end.
    routes = [("a", "b", 3), ("b", "a", 1), ("c", "d", 1), ("d", "e", 2), ("e", "c", 1), ("e", "f", 4), (None, "a", 2), ("b", None, 9)]
    edges = spark.createDataFrame(routes, "src string, dst string, weight long")
    names = ["a", "b", "c", "d", "e", "f", "g"]
    nodes = spark.createDataFrame([(x,) for x in [*names, "a", None]], "node string")
    m = np.zeros((len(names), len(names)))
    for src, dst, weight in routes:
        if src and dst:
            m[names.index(dst), names.index(src)] = weight
    out = m.sum(axis=0)
    m = np.where(out > 0, m / np.where(out > 0, out, 1), 1 / len(names))
    rank = np.full(len(names), 1 / len(names))
    for _ in range(500):
        rank = 0.85 * m @ rank + 0.15 / len(names)
    got = {r.airport: r.rank for r in pagerank(nodes, edges).collect()}
    assert got == pytest.approx(dict(zip(names, rank, strict=True)), abs=1e-8)
    assert pagerank(nodes.limit(0), edges.limit(0)).count() == 0


def test_hops_match_breadth_first_search(flights):
    edges = defaultdict(set)
    for r in flights.filter(~F.col("Cancelled")).select("Origin", "Dest").distinct().collect():
        edges[r.Origin].add(r.Dest)
    sources = {r.Origin for r in flights.filter(F.col("OriginCityName") == "Chicago, IL").select("Origin").collect()}
    hops = {s: 0 for s in sources}
    todo = deque(sources)
    while todo:
        u = todo.popleft()
        for v in edges[u]:
            if v not in hops:
                hops[v] = hops[u] + 1
                todo.append(v)
    got = {r.airport: r.hops for r in network.airport_hops_from_city(flights).collect()}
    assert got == hops


def test_heavy_hitters_keep_their_guarantee(spark, small_folder):
    weights = log_reports.airport_day_airline_pairs(read_flight_log(spark, small_folder))
    exact = Counter()
    for r in weights.collect():
        exact[(r.airline_a, r.airline_b)] += r.weight
    total = sum(exact.values())
    capacity = 8
    summary = {(r.airline_a, r.airline_b): (r.estimate, r.max_error) for r in heavy_hitters(weights, ["airline_a", "airline_b"], "weight", capacity).collect()}
    assert len(summary) <= capacity
    for pair, (est, err) in summary.items():
        assert est <= exact[pair] <= est + err
        assert err == total // (capacity + 1)
    for pair, w in exact.items():
        if w > total / (capacity + 1):
            assert pair in summary


def test_cancellation_model_beats_chance_on_held_out_rows(spark):
    import random

    rng = random.Random(3)
    rows = []
    # Made-up flights: one airline and one airport cancel far more often.
    for i in range(4000):
        airline = rng.choice(["Storm Air", "Calm Air", "Even Air"])
        origin = rng.choice(["AAA", "BBB", "CCC", "DDD"])
        p = 0.02 + (0.5 if airline == "Storm Air" else 0) + (0.3 if origin == "AAA" else 0)
        day = 1 + i % 28
        rows.append((f"2021-02-{day:02d}", 2, airline, origin, "ZZZ", rng.random() < p, 600 + 100 * (i % 12)))
    df = spark.createDataFrame(
        rows, "d string, Month int, Airline string, Origin string, Dest string, Cancelled boolean, CRSDepTime int"
    ).select(
        F.to_date("d").alias("FlightDate"), "Month", "Airline", "Origin", "Dest", "Cancelled", "CRSDepTime",
        F.lit(1).alias("Flight_Number_Operating_Airline"),
    )
    scored = batch_jobs.cancellation_risk_model(df).filter(F.col("sample") == "holdout").toPandas()
    pos = scored[scored.Cancelled].cancel_probability.to_numpy()
    neg = scored[~scored.Cancelled].cancel_probability.to_numpy()
    auc = (pos[:, None] > neg[None, :]).mean() + 0.5 * (pos[:, None] == neg[None, :]).mean()
    assert auc > 0.75


def test_risk_training_holds_flights_alike_once(spark):
    # Made-up flights: 300 rows with six different sets of features.
    flights = spark.range(300).selectExpr(
        "DATE'2021-02-01' AS FlightDate", "2 AS Month", "concat('Air ', id % 3) AS Airline", "'AAA' AS Origin", "'ZZZ' AS Dest",
        "id % 2 = 0 AS Cancelled", "600 AS CRSDepTime", "CAST(id AS int) AS Flight_Number_Operating_Airline",
    )
    alike = model.alike_flights(model.risk_features(flights)).collect()
    assert len(alike) == 6 and all(row.flights == 50 for row in alike)


def test_one_stop_connections_across_weeks_and_at_both_limits(spark):
    # Made-up flights: one lands at 23:30 on a Wednesday, when a week of minutes since 1970 ends; others leave 44 to 241 minutes later.
    day = "f.FlightDate, 1 AS Month, 'Air' AS Airline, f.Origin, f.Origin AS OriginCityName, f.Dest, f.Dest AS DestCityName"
    flights = spark.sql(f"""
        SELECT {day}, false AS Cancelled, false AS Diverted, f.CRSDepTime, CAST(f.CRSDepTime AS double) AS DepTime, 0D AS DepDelay,
               f.ArrTime, 0D AS ArrDelay, 60D AS AirTime, 100D AS Distance, f.n AS Flight_Number_Operating_Airline, 'N1' AS Tail_Number
        FROM VALUES (DATE'2021-01-06', 'A', 'B', 2200, 2330D, 1), (DATE'2021-01-07', 'B', 'C', 14, 200D, 2),
            (DATE'2021-01-07', 'B', 'C', 15, 200D, 3), (DATE'2021-01-07', 'B', 'C', 330, 500D, 4),
            (DATE'2021-01-07', 'B', 'C', 331, 500D, 5), (DATE'2021-01-07', 'B', 'A', 100, 200D, 6)
            AS f(FlightDate, Origin, Dest, CRSDepTime, ArrTime, n)""")
    assert [tuple(row) for row in connections.one_stop_connections(flights).collect()] == [("A", "B", "C", 2, 0)]


def test_incremental_ingest_loads_each_line_once(spark, small_folder):
    lines = read_flight_csv_lines(spark, small_folder)
    table, quarantine, manifest = csv_ingest.incremental_paths(work_path(spark, "test_ingest"))
    # A run that stopped after writing but before recording its files.
    first_files = lines.select("source_file").distinct().orderBy("source_file").limit(2)
    csv_ingest.write_ingest(lines.join(first_files, "source_file", "left_semi"), table, quarantine)
    runs = []
    while n := csv_ingest.ingest_new_csv_files(lines, table, quarantine, manifest, max_files=7):
        runs.append(n)
    assert runs == [7, 7, 4]
    assert csv_ingest.ingest_new_csv_files(lines, table, quarantine, manifest) == 0
    got = sorted(map(tuple, csv_ingest.read_ingested(spark, table).collect()), key=repr)
    want = sorted(map(tuple, csv_ingest.ingest_flight_csv(lines).collect()), key=repr)
    assert got == want
    got_q = sorted(map(tuple, csv_ingest.read_quarantine(spark, quarantine).collect()))
    want_q = sorted(map(tuple, csv_ingest.flight_csv_quarantine(lines).collect()))
    assert got_q == want_q


def test_partitioned_write_round_trips_and_reruns_replace(spark, odd_folder):
    flights = read_flights(spark, odd_folder)
    out = work_path(spark, "test_partitioned")
    first = sorted(map(tuple, batch_jobs.write_flights_partitioned(flights, out).collect()), key=repr)
    again = sorted(map(tuple, batch_jobs.write_flights_partitioned(flights, out).collect()), key=repr)
    assert first == again
    assert sum(r[2] for r in first) == flights.count()
    assert any(r[0] is None and r[1] is None for r in first) == (flights.filter("FlightDate IS NULL").count() > 0)
    back = spark.read.parquet(out).drop("flight_year", "flight_month")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, flights.collect()), key=repr)


def test_answers_report_lists_pairs_then_answers(spark, small_folder):
    rows = jobs.flight_answers_report(spark, small_folder).collect()
    sections = Counter(r.section for r in rows)
    assert sections["airline_pairs"] == 10 and sections["flight_answers"] == 4
    pairs = sorted((r.position, r.name) for r in rows if r.section == "airline_pairs")
    assert [p for p, _ in pairs] == list(range(1, 11))


def test_approx_top_pairs_are_the_heaviest(spark, small_folder):
    exact = {(r.airline_a, r.airline_b): r.pair_count for r in jobs.airline_pair_cooccurrence(spark, small_folder).collect()}
    top = jobs.approx_top_airline_pairs(spark, small_folder).orderBy("rank").collect()
    assert top
    heaviest = max(exact.values())
    assert exact[(top[0].airline_a, top[0].airline_b)] >= heaviest - top[0].max_error
    assert os.environ.get("TEST_DATA_DIR")


def test_route_delay_percentiles_are_values_of_the_right_rank(flights):
    values = defaultdict(list)
    completed = flights.filter(~F.col("Cancelled") & ~F.col("Diverted") & F.col("ArrDelay").isNotNull())
    for r in completed.select("Origin", "Dest", "ArrDelay").collect():
        values[(r.Origin, r.Dest)].append(r.ArrDelay)
    result = flight_reports.route_delay_percentiles(flights).collect()
    assert len(result) == len(values)
    for r in result:
        xs = sorted(values[(r.origin, r.dest)])
        n = len(xs)
        assert r.completed_flights == n
        for q, got in ((0.5, r.median_arr_delay), (0.9, r.p90_arr_delay)):
            assert got in xs
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            lo, hi = xs.index(got) + 1, n - xs[::-1].index(got)
            assert lo - slack <= target <= hi + slack
