"""Reports over the raw flight log: airline pair co-occurrence and ingest checks.

Inputs are DataFrames of log lines (``line_id``, ``source_file``, ``line``),
as stored or as read from the text files by
:func:`contrail.sources.scan_text_lines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.cooccurrence import (
    collect_group_items,
    count_group_items,
    filter_shared_groups,
    pair_cooccurrence,
    sum_pair_weights,
    weighted_group_pairs,
)
from contrail.operators.log_lines import (
    bad_dates,
    clean_flight_log,
    count_on_time_lines,
    file_stats,
    late_lines,
    parse_flight_lines,
    short_lines,
    with_valid_dates,
)
from contrail.operators.ranking import first_n_pairs, rank_pairs, sorted_pairs, top_k

GROUP = ["flight_date", "origin"]


def parsed_log(lines: DataFrame) -> DataFrame:
    """Usable lines, read by position (see :func:`parse_flight_lines`)."""
    return parse_flight_lines(lines, on_short="drop")


def airline_pair_cooccurrence(lines: DataFrame) -> DataFrame:
    """Per unordered airline pair: sum over shared (date, origin) groups of the smaller line count."""
    return pair_cooccurrence(parsed_log(lines), GROUP, "airline")


def airline_pair_cooccurrence_first_seen(lines: DataFrame, order_col: str = "line_id") -> DataFrame:
    """As :func:`airline_pair_cooccurrence`, each pair oriented by first appearance in its group.

    ``order_col`` orders lines: ``line_id`` for stored line tables, or
    ``line_order`` for lines read from text files with ``with_order=True``.
    """
    rows = parse_flight_lines(lines, on_short="drop", keep=("line_id", order_col))
    return pair_cooccurrence(rows, GROUP, "airline", order_col=order_col)


def airline_pair_cooccurrence_by_origin(lines: DataFrame) -> DataFrame:
    """Pair co-occurrence kept apart per origin airport, to see where carriers meet.

    Summed over origins it gives :func:`airline_pair_cooccurrence`.
    """
    return pair_cooccurrence(parsed_log(lines), GROUP, "airline", by=["origin"])


def hub_airport_day_load(lines: DataFrame, hubs: int = 3) -> DataFrame:
    """Per day at the ``hubs`` busiest origins: lines, distinct airlines and share of the day's lines.

    Everything is computed from per-(date, origin, airline) counts, so a hub
    holding a large share of the log costs one partial row per airline and
    map task. The busiest origins are a top-k over per-origin totals.
    """
    counts = count_group_items(parsed_log(lines), GROUP, "airline")
    per_group = counts.groupBy(*GROUP).agg(
        F.sum("n").cast("bigint").alias("n_lines"), F.count(F.lit(1)).alias("n_airlines")
    )
    per_day = per_group.groupBy("flight_date").agg(F.sum("n_lines").alias("_day_lines"))
    totals = per_group.groupBy("origin").agg(F.sum("n_lines").alias("_origin_lines"))
    busiest = top_k(totals, [F.col("_origin_lines").desc(), F.col("origin").asc()], hubs).select("origin")
    return (
        per_group.join(busiest, "origin", "left_semi")
        .join(per_day, "flight_date")
        .select(
            "flight_date", "origin", "n_lines", "n_airlines",
            (F.col("n_lines") / F.col("_day_lines")).alias("share_of_day"),
        )
    )


def first_ten_airline_pairs(lines: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` pairs in (airline_a, airline_b) order, as the daily report prints them."""
    return first_n_pairs(airline_pair_cooccurrence(lines), n).select(
        "list_position", "airline_a", "airline_b", "pair_count"
    )


def airline_pairs_ranked_by_count(lines: DataFrame) -> DataFrame:
    """Every pair with ``pair_rank``: count descending, then names ascending."""
    return rank_pairs(airline_pair_cooccurrence(lines)).select(
        "pair_rank", "airline_a", "airline_b", "pair_count"
    )


def airport_day_airlines(lines: DataFrame) -> DataFrame:
    """Per (date, origin): the airline of every line, repeats kept, sorted; and the line count."""
    counts = count_group_items(parsed_log(lines), GROUP, "airline")
    return collect_group_items(counts, GROUP, "airline").select(
        *GROUP, F.col("items").alias("airlines"), F.col("n_rows").alias("n_lines")
    )


def airport_day_airline_counts(lines: DataFrame) -> DataFrame:
    """Lines per (date, origin, airline)."""
    return count_group_items(parsed_log(lines), GROUP, "airline", count_col="n_lines").select(
        *GROUP, "airline", "n_lines"
    )


def shared_airport_days(lines: DataFrame) -> DataFrame:
    """(date, origin) groups whose lines name at least two distinct airlines."""
    counts = count_group_items(parsed_log(lines), GROUP, "airline")
    return filter_shared_groups(counts, GROUP, "airline").select(
        *GROUP, F.col("n_items").alias("n_airlines"), F.col("n_rows").cast("bigint").alias("n_lines")
    )


def airport_day_airline_pairs(lines: DataFrame) -> DataFrame:
    """Every pair of distinct airlines within each (date, origin), weighted by the smaller count."""
    counts = count_group_items(parsed_log(lines), GROUP, "airline")
    return weighted_group_pairs(counts, GROUP, "airline")


def parse_flight_log(lines: DataFrame) -> DataFrame:
    """Every line with at least three fields, read by position."""
    return parsed_log(lines)


def flight_log_short_lines(lines: DataFrame) -> DataFrame:
    """Lines with fewer than three fields, with their field count."""
    return short_lines(lines)


def cleaned_log(lines: DataFrame) -> DataFrame:
    """Quote-aware cleaned lines with ``source_file`` kept for lineage."""
    return clean_flight_log(lines, keep=("line_id", "source_file"))


def clean_log(lines: DataFrame) -> DataFrame:
    """The cleaned log table: ``line_id``, ``flight_date``, ``airline``, ``origin``."""
    return clean_flight_log(lines)


def flight_log_bad_dates(lines: DataFrame) -> DataFrame:
    """Cleaned lines whose date is missing or not a real ``yyyy-mm-dd`` day."""
    return bad_dates(cleaned_log(lines)).select("line_id", "source_file", "flight_date")


def sorted_airline_pairs(lines: DataFrame) -> DataFrame:
    """The whole pair list in alphabetical order, with each pair's place in it."""
    return sorted_pairs(airline_pair_cooccurrence(lines))


def airline_pair_cooccurrence_trend(lines: DataFrame) -> DataFrame:
    """Pair co-occurrence per week from Monday; 0 in weeks in which a pair shares no airport-day."""
    valid = with_valid_dates(cleaned_log(lines)).filter(F.col("airline").isNotNull())
    week = F.trunc("flight_day", "week").alias("week_start")
    counts = valid.groupBy("flight_day", "origin", "airline").agg(F.count("*").alias("n"))
    pairs = weighted_group_pairs(counts, ["flight_day", "origin"], "airline")
    weekly = pairs.groupBy(week, "airline_a", "airline_b").agg(F.sum("weight").alias("pair_count"))
    # One row: the weeks of the log.
    weeks = valid.select(week).agg(F.collect_set("week_start").alias("weeks"))
    every_week = weekly.select("airline_a", "airline_b").distinct().join(F.broadcast(weeks))
    every_week = every_week.select(F.explode("weeks").alias("week_start"), "airline_a", "airline_b")
    found = every_week.join(weekly, ["week_start", "airline_a", "airline_b"], "left")
    return found.withColumn("pair_count", F.coalesce("pair_count", F.lit(0)).cast("bigint"))


def airline_pairs_from_clean_log(lines: DataFrame) -> DataFrame:
    """Pair co-occurrence over cleaned lines with a valid date and an airline."""
    valid = with_valid_dates(cleaned_log(lines)).filter(F.col("airline").isNotNull())
    return pair_cooccurrence(valid, GROUP, "airline")


def late_log_lines(lines: DataFrame) -> DataFrame:
    """Valid-date lines delivered in a file dated after their flight date, with days late."""
    return late_lines(cleaned_log(lines))


def flight_log_file_stats(lines: DataFrame) -> DataFrame:
    """Per file: lines, header lines, short lines, clean lines and late lines."""
    return file_stats(lines).select("source_file", "n_lines", "n_headers", "n_short", "n_clean", "n_late")


def daily_pair_counts_with_lateness(lines: DataFrame, max_days_late: int = 7) -> DataFrame:
    """Daily pair co-occurrence ignoring lines more than ``max_days_late`` days late."""
    pairs = weighted_group_pairs(count_on_time_lines(lines, max_days_late), ["flight_day", "origin"], "airline")
    return sum_pair_weights(pairs, by=["flight_day"]).select(
        F.col("flight_day").alias("flight_date"), "airline_a", "airline_b", "pair_count"
    )


# Reference SQL (DuckDB) for the reports above, over a view ``flight_log``.
# The positional reading: split on every comma after dropping one trailing CR.
_PARSED_LOG = r"""
parsed AS (
    SELECT line_id, source_file, f[1] AS flight_date, f[2] AS airline, f[3] AS origin
    FROM (SELECT line_id, source_file, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM flight_log)
    WHERE len(f) >= 3
),
counts AS (
    SELECT flight_date, origin, airline, count(*) AS n, min(line_id) AS first_id
    FROM parsed GROUP BY flight_date, origin, airline
)"""

_PAIR_TOTALS = """
SELECT a.airline AS airline_a, b.airline AS airline_b, CAST(sum(least(a.n, b.n)) AS BIGINT) AS pair_count
FROM counts a JOIN counts b
  ON a.flight_date = b.flight_date AND a.origin = b.origin AND a.airline < b.airline
GROUP BY 1, 2"""

AIRLINE_PAIR_COOCCURRENCE_SQL = f"WITH {_PARSED_LOG}{_PAIR_TOTALS}"

AIRLINE_PAIR_COOCCURRENCE_FIRST_SEEN_SQL = f"""WITH {_PARSED_LOG}
SELECT a.airline AS airline_a, b.airline AS airline_b, CAST(sum(least(a.n, b.n)) AS BIGINT) AS pair_count
FROM counts a JOIN counts b
  ON a.flight_date = b.flight_date AND a.origin = b.origin AND a.first_id < b.first_id
GROUP BY 1, 2"""

AIRLINE_PAIR_COOCCURRENCE_BY_ORIGIN_SQL = f"""WITH {_PARSED_LOG}
SELECT a.origin, a.airline AS airline_a, b.airline AS airline_b, CAST(sum(least(a.n, b.n)) AS BIGINT) AS pair_count
FROM counts a JOIN counts b
  ON a.flight_date = b.flight_date AND a.origin = b.origin AND a.airline < b.airline
GROUP BY 1, 2, 3"""

HUB_AIRPORT_DAY_LOAD_SQL = f"""WITH {_PARSED_LOG},
groups AS (SELECT flight_date, origin, CAST(sum(n) AS BIGINT) AS n_lines, count(*) AS n_airlines FROM counts GROUP BY 1, 2),
days AS (SELECT flight_date, sum(n_lines) AS day_lines FROM groups GROUP BY 1),
hubs AS (SELECT origin FROM groups GROUP BY 1 ORDER BY sum(n_lines) DESC, origin LIMIT 3)
SELECT g.flight_date, g.origin, g.n_lines, g.n_airlines, g.n_lines / d.day_lines AS share_of_day
FROM groups g JOIN days d ON g.flight_date = d.flight_date
WHERE g.origin IN (SELECT origin FROM hubs)"""

FIRST_TEN_AIRLINE_PAIRS_SQL = f"""WITH {_PARSED_LOG}, pairs AS ({_PAIR_TOTALS})
SELECT CAST(row_number() OVER (ORDER BY airline_a, airline_b) AS INTEGER) AS list_position,
       airline_a, airline_b, pair_count
FROM pairs ORDER BY airline_a, airline_b LIMIT 10"""

AIRLINE_PAIRS_RANKED_BY_COUNT_SQL = f"""WITH {_PARSED_LOG}, pairs AS ({_PAIR_TOTALS})
SELECT CAST(row_number() OVER (ORDER BY pair_count DESC, airline_a, airline_b) AS INTEGER) AS pair_rank,
       airline_a, airline_b, pair_count
FROM pairs"""

AIRPORT_DAY_AIRLINES_SQL = f"""WITH {_PARSED_LOG}
SELECT flight_date, origin, list(airline ORDER BY airline) AS airlines, count(*) AS n_lines
FROM parsed GROUP BY 1, 2"""

AIRPORT_DAY_AIRLINE_COUNTS_SQL = f"""WITH {_PARSED_LOG}
SELECT flight_date, origin, airline, n AS n_lines FROM counts"""

SHARED_AIRPORT_DAYS_SQL = f"""WITH {_PARSED_LOG}
SELECT flight_date, origin, count(*) AS n_airlines, CAST(sum(n) AS BIGINT) AS n_lines
FROM counts GROUP BY 1, 2 HAVING count(*) >= 2"""

AIRPORT_DAY_AIRLINE_PAIRS_SQL = f"""WITH {_PARSED_LOG}
SELECT a.flight_date, a.origin, a.airline AS airline_a, b.airline AS airline_b, least(a.n, b.n) AS weight
FROM counts a JOIN counts b
  ON a.flight_date = b.flight_date AND a.origin = b.origin AND a.airline < b.airline"""

PARSE_FLIGHT_LOG_SQL = f"""WITH {_PARSED_LOG}
SELECT line_id, flight_date, airline, origin FROM parsed"""

FLIGHT_LOG_SHORT_LINES_SQL = r"""
SELECT line_id, source_file, CAST(len(f) AS INTEGER) AS n_fields
FROM (SELECT line_id, source_file, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM flight_log)
WHERE len(f) < 3"""

# The clean reading: quote-aware fields, quotes removed, headers and lines
# without an origin dropped, empty date or airline as NULL.
CLEAN_LOG_CTE = r"""
quoted AS (
    SELECT line_id, source_file,
           list_transform(
               regexp_extract_all(',' || regexp_replace(line, '\r$', ''), ',("(?:[^"]|"")*"[^,]*|"[^"]*$|[^,]*)', 1),
               lambda x: CASE
                   WHEN NOT starts_with(x, '"') THEN x
                   WHEN regexp_matches(x, '^"((?:[^"]|"")*)"')
                   THEN replace(regexp_extract(x, '^"((?:[^"]|"")*)"', 1), '""', '"')
                        || regexp_replace(x, '^"((?:[^"]|"")*)"', '')
                   ELSE x[2:] END) AS f
    FROM flight_log
),
clean AS (
    SELECT line_id, source_file, nullif(f[1], '') AS flight_date, nullif(f[2], '') AS airline, f[3] AS origin
    FROM quoted WHERE len(f) >= 3 AND f[1] <> 'FlightDate' AND f[3] <> ''
),
valid AS (
    SELECT *, CAST(try_strptime(flight_date, '%Y-%m-%d') AS DATE) AS flight_day,
           CAST(try_strptime(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d') AS DATE) AS file_date
    FROM clean
    WHERE regexp_full_match(flight_date, '\d{4}-\d{2}-\d{2}') AND try_strptime(flight_date, '%Y-%m-%d') IS NOT NULL
)"""

CLEAN_FLIGHT_LOG_SQL = f"""WITH {CLEAN_LOG_CTE}
SELECT line_id, flight_date, airline, origin FROM clean"""

FLIGHT_LOG_BAD_DATES_SQL = f"""WITH {CLEAN_LOG_CTE}
SELECT line_id, source_file, flight_date FROM clean
WHERE line_id NOT IN (SELECT line_id FROM valid)"""

AIRLINE_PAIRS_FROM_CLEAN_LOG_SQL = f"""WITH {CLEAN_LOG_CTE},
counts AS (SELECT flight_day, origin, airline, count(*) AS n FROM valid WHERE airline IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.airline AS airline_a, b.airline AS airline_b, CAST(sum(least(a.n, b.n)) AS BIGINT) AS pair_count
FROM counts a JOIN counts b
  ON a.flight_day = b.flight_day AND a.origin = b.origin AND a.airline < b.airline
GROUP BY 1, 2"""

LATE_LOG_LINES_SQL = f"""WITH {CLEAN_LOG_CTE}
SELECT line_id, source_file, flight_day AS flight_date, CAST(file_date - flight_day AS INTEGER) AS days_late
FROM valid WHERE file_date > flight_day"""

DAILY_PAIR_COUNTS_WITH_LATENESS_SQL = f"""WITH {CLEAN_LOG_CTE},
counts AS (
    SELECT flight_day, origin, airline, count(*) AS n FROM valid
    WHERE airline IS NOT NULL AND NOT coalesce(file_date - flight_day > 7, false)
    GROUP BY 1, 2, 3
)
SELECT a.flight_day AS flight_date, a.airline AS airline_a, b.airline AS airline_b,
       CAST(sum(least(a.n, b.n)) AS BIGINT) AS pair_count
FROM counts a JOIN counts b
  ON a.flight_day = b.flight_day AND a.origin = b.origin AND a.airline < b.airline
GROUP BY 1, 2, 3"""

FLIGHT_LOG_FILE_STATS_SQL = rf"""WITH {CLEAN_LOG_CTE},
late AS (SELECT line_id FROM valid WHERE file_date > flight_day),
marked AS (
    SELECT l.source_file,
           regexp_replace(l.line, '\r$', '') = 'FlightDate,Airline,Origin' AS is_header,
           len(string_split(regexp_replace(l.line, '\r$', ''), ',')) < 3 AS is_short,
           c.line_id IS NOT NULL AS is_clean,
           t.line_id IS NOT NULL AS is_late
    FROM flight_log l
    LEFT JOIN clean c ON c.line_id = l.line_id
    LEFT JOIN late t ON t.line_id = l.line_id
)
SELECT source_file, count(*) AS n_lines,
       count(*) FILTER (WHERE is_header) AS n_headers,
       count(*) FILTER (WHERE is_short) AS n_short,
       count(*) FILTER (WHERE is_clean) AS n_clean,
       count(*) FILTER (WHERE is_late) AS n_late
FROM marked GROUP BY 1"""

SORTED_AIRLINE_PAIRS_SQL = f"""
SELECT row_number() OVER (ORDER BY airline_a, airline_b) AS list_position, airline_a, airline_b, pair_count
FROM ({AIRLINE_PAIR_COOCCURRENCE_SQL})"""

AIRLINE_PAIR_COOCCURRENCE_TREND_SQL = f"""
WITH valid AS (
  SELECT try_cast(flight_date AS DATE) AS day, origin, airline FROM ({CLEAN_FLIGHT_LOG_SQL})
  WHERE airline IS NOT NULL AND regexp_full_match(flight_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND try_cast(flight_date AS DATE) IS NOT NULL),
n AS (SELECT day, origin, airline, count(*) AS n FROM valid GROUP BY ALL),
p AS (SELECT date_trunc('week', a.day)::DATE AS week_start, a.airline AS airline_a, b.airline AS airline_b,
             sum(least(a.n, b.n)) AS k
      FROM n a JOIN n b ON a.day = b.day AND a.origin = b.origin AND a.airline < b.airline GROUP BY ALL),
w AS (SELECT DISTINCT date_trunc('week', day)::DATE AS week_start FROM valid)
SELECT w.week_start, q.airline_a, q.airline_b, coalesce(p.k, 0)::BIGINT AS pair_count
FROM w CROSS JOIN (SELECT DISTINCT airline_a, airline_b FROM p) q LEFT JOIN p USING (week_start, airline_a, airline_b)"""
