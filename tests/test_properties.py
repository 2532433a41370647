"""Properties of pair co-occurrence on random small logs, against a plain-Python count."""

from __future__ import annotations

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from contrail.plans import log_reports

# Made-up values, including an impossible date, odd spacing and a stray quote.
DATES = ["2021-12-01", "2021-12-02", "2023-14-03"]
AIRLINES = ["Alpha", "Beta", "beta", " Gamma", '"Delta']
ORIGINS = ["AAA", "BBB", ""]

line = st.tuples(st.sampled_from(DATES), st.sampled_from(AIRLINES), st.sampled_from(ORIGINS)).map(",".join)
logs = st.lists(st.one_of(line, st.sampled_from(["", "short,line"])), min_size=0, max_size=40)


def brute_force(lines):
    groups = defaultdict(Counter)
    first = {}
    for i, text in enumerate(lines, start=1):
        fields = text.split(",")
        if len(fields) < 3:
            continue
        key = (fields[0], fields[2])
        groups[key][fields[1]] += 1
        first.setdefault((key, fields[1]), i)
    plain, seen = Counter(), Counter()
    for key, counts in groups.items():
        names = sorted(counts)
        for i, a in enumerate(names):
            for b in names[i + 1 :]:
                w = min(counts[a], counts[b])
                plain[(a, b)] += w
                x, y = sorted((a, b), key=lambda n: first[(key, n)])
                seen[(x, y)] += w
    return sorted((a, b, n) for (a, b), n in plain.items()), sorted((a, b, n) for (a, b), n in seen.items())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=logs)
def test_pairs_match_a_plain_count(spark, lines):
    df = spark.createDataFrame(
        [(i, "f.txt", text) for i, text in enumerate(lines, start=1)], "line_id long, source_file string, line string"
    )
    plain, seen = brute_force(lines)
    got_plain = sorted(map(tuple, log_reports.airline_pair_cooccurrence(df).collect()))
    got_seen = sorted(map(tuple, log_reports.airline_pair_cooccurrence_first_seen(df).collect()))
    assert got_plain == plain
    assert got_seen == seen
    # Folding each first-seen pair onto its name order gives the default result.
    folded = Counter()
    for a, b, n in got_seen:
        folded[tuple(sorted((a, b)))] += n
    assert sorted((a, b, n) for (a, b), n in folded.items()) == got_plain
