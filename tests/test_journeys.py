"""Frequent paths against a statement that enumerates all of them, and on small sessions."""

import random
from collections import defaultdict

import pytest

from flowtally.operators.sessions import SESSION_GAP_MS
from flowtally.plans.journeys import frequent_host_paths, frequent_paths
from tests.compare import duckdb_rows, same_rows, statement_for

SCHEMA = "who string, at long, place string, path int"


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_host_paths_match_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    got = frequent_host_paths(spark, folder)
    assert got.columns == ["path", "phones", "sessions"]
    same_rows([tuple(r) for r in got.collect()], duckdb_rows(statement_for("frequent_host_paths"), folder))


def enumerated(rows, least):
    """All runs of each session, in plain Python."""
    sessions, who_before, ms_before = [], None, None
    for who, ms, place in sorted({r[:3] for r in rows if None not in r[:3]}):
        if who != who_before or ms - ms_before > SESSION_GAP_MS:
            sessions.append((who, []))
        if sessions[-1][1][-1:] != [place]:
            sessions[-1][1].append(place)
        who_before, ms_before = who, ms
    holding = defaultdict(set)
    for number, (who, places) in enumerate(sessions):
        for a in range(len(places)):
            for b in range(a + 2, len(places) + 1):
                holding["\t".join(places[a:b])].add((who, number))
    counts = {p: (len({w for w, _ in s}), len(s)) for p, s in holding.items()}
    return {p: c for p, c in counts.items() if c[0] >= least}


@pytest.mark.parametrize("least", [1, 2, 3])
def test_paths_of_any_length(spark, least):
    # Made-up visits: five visitors among three places, the first one with most visits,
    # with repeated rows, ties in time, gaps of exactly half an hour and missing values.
    draw = random.Random(least)
    rows = [(None, 1, "a", 0), ("v1", None, "a", 0), ("v1", 1, None, 0)]
    for k, count in enumerate([60, 9, 8, 7, 1]):
        ms = 0
        for _ in range(count):
            ms += draw.choice([0, 1, 1000, SESSION_GAP_MS, SESSION_GAP_MS + 1])
            rows += [(f"v{k}", ms, draw.choice("abc"), 0)] * draw.choice([1, 2])
    got = frequent_paths(spark.createDataFrame(rows, SCHEMA), "who", "place", "at", least).collect()
    assert {r.path: (r.visitors, r.sessions) for r in got} == enumerated(rows, least)


def test_no_visits(spark):
    assert frequent_paths(spark.createDataFrame([], SCHEMA), "who", "place", "at").collect() == []
