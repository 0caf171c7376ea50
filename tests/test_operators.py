"""Distributed operators checked against plain-Python versions of the same
computation on rows built here, including a skewed key."""

import random

from pyspark.sql import functions as F

from flowtally.functions import fields as X
from flowtally.operators import duplicates as D
from flowtally.operators import ordering as O
from flowtally.operators import rankings as R
from flowtally.operators import sessions as SS
from flowtally.operators import sketches as SK


def test_number_rows_matches_a_sort(spark):
    rng = random.Random(7)
    rows = [(f"p{rng.randrange(500):04d}", rng.randrange(50)) for _ in range(5000)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(11)
    got = O.number_rows(df, [F.col("v").desc(), F.col("k").asc()], "pos").collect()
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    got_sorted = sorted(got, key=lambda r: r.pos)
    assert [r.pos for r in got_sorted] == list(range(1, len(rows) + 1))
    assert [(r.k, r.v) for r in got_sorted] == want


def test_number_rows_within_groups(spark):
    rows = [("g0" if i % 10 else "g1", i) for i in range(2000)]  # one large group
    df = spark.createDataFrame(rows, "g string, v int")
    got = O.number_rows(df, [F.col("v").asc()], "pos", ["g"]).collect()
    for g in ("g0", "g1"):
        mine = sorted((r.v, r.pos) for r in got if r.g == g)
        assert [p for _, p in mine] == list(range(1, len(mine) + 1))


def test_shared_ranks(spark):
    totals = [("a", 5), ("b", 9), ("c", 5), ("d", 1), ("e", 9), ("f", 0)]
    df = spark.createDataFrame(totals, "phone string, total_flow bigint")
    got = {r.phone: (r.rank, r.dense_rank) for r in R.shared_ranks(df).collect()}
    assert got == {"b": (1, 1), "e": (1, 1), "a": (3, 2), "c": (3, 2), "d": (5, 3), "f": (6, 4)}


def test_running_share(spark):
    totals = [(f"p{i}", t) for i, t in enumerate([5, 3, 3, 0, 9])]
    df = spark.createDataFrame(totals, "phone string, total_flow bigint").repartition(3)
    got = sorted(R.running_share(df).collect(), key=lambda r: r.position)
    assert [(r.phone, r.cumulative_flow) for r in got] == [
        ("p4", 9), ("p0", 14), ("p1", 17), ("p2", 20), ("p3", 20)]
    assert got[-1].cumulative_share == 1.0


def test_running_share_of_zero_total_is_null(spark):
    df = spark.createDataFrame([("a", 0), ("b", 0)], "phone string, total_flow bigint")
    assert all(r.cumulative_share is None for r in R.running_share(df).collect())


def test_nearest_rank_percentiles(spark):
    df = spark.createDataFrame([(f"p{i}", i * 10) for i in range(1, 11)], "phone string, total_flow bigint")
    got = {r.q: r.total_flow for r in R.nearest_rank_percentiles(df, ["0.25", "0.5", "0.99", "1.0"]).collect()}
    assert got == {0.25: 30, 0.5: 50, 0.99: 100, 1.0: 100}
    empty = df.where(F.lit(False))
    assert R.nearest_rank_percentiles(empty, ["0.5"]).collect() == []


def brute_sessions(rows, gap):
    out = {}
    by_key = {}
    for k, t, u, d in rows:
        by_key.setdefault(k, []).append((t, u, d))
    for k, recs in by_key.items():
        recs.sort()
        cur = None
        for t, u, d in recs:
            if cur is None or t - cur[1] > gap:
                if cur:
                    out.setdefault(k, []).append(tuple(cur))
                cur = [t, t, 0, 0, 0]
            cur[1] = t
            cur[2] += 1
            cur[3] += u
            cur[4] += d
        out.setdefault(k, []).append(tuple(cur))
    return sorted((k, *s) for k, ss in out.items() for s in ss)


def test_sessions_match_brute_force_with_a_hot_phone(spark):
    rng = random.Random(3)
    gap = SS.SESSION_GAP_MS
    rows = []
    t = 0
    for _ in range(3000):  # one phone with most records, gaps around the limit
        t += rng.choice([1000, gap, gap + 1, 5 * gap, 60_000])
        rows.append(("hot", t, rng.randrange(100), rng.randrange(100)))
    for k in range(50):
        for _ in range(rng.randrange(1, 20)):
            rows.append((f"p{k}", rng.randrange(0, 50 * gap), 1, 2))
    df = spark.createDataFrame(rows, "phone string, record_ms long, up_flow long, down_flow long").repartition(9)
    got = sorted(
        (r.phone, round(r.session_start.timestamp() * 1000), round(r.session_end.timestamp() * 1000),
         r.lines, r.up_flow, r.down_flow)
        for r in SS.sessionize(df).collect()
    )
    assert got == brute_sessions(rows, gap)


def test_sessions_are_not_gathered_in_few_tasks(spark):
    # A hundred phones: few rows, which Spark would put into one task.
    df = spark.range(1000).selectExpr(
        "concat('p', id % 100) phone", "id * 60000 record_ms", "1L up_flow", "1L down_flow"
    )
    tasks = SS.sessionize(df).select(F.spark_partition_id()).distinct().count()
    assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_frequent_items_bounds_on_skewed_data(spark):
    rng = random.Random(11)
    items = ["hot"] * 3000 + ["warm"] * 300 + [f"c{rng.randrange(5000)}" for _ in range(20000)]
    rng.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "phone string").repartition(6)
    got = {r.phone: r.records for r in SK.frequent_items(df, "phone", 0.01, 0.005).collect()}
    n = len(items)
    counts = {}
    for x in items:
        counts[x] = counts.get(x, 0) + 1
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got and abs(got[k] - c) <= 0.005 * n
        if c < 0.005 * n:
            assert k not in got


def test_identical_files(spark):
    files = {
        "log_b.dat": ["x", "y", "\ufeffz"],
        "log_a.dat": ["x", "y", "\ufeffz"],
        "log_c.dat": ["x", "y", "z"],  # differs only by the byte-order mark
        "log_d.dat": ["x", "y", "\ufeffz"],
        "log_e.dat": ["x", "y"],
    }
    rows = [(f, i + 1, v) for f, vs in files.items() for i, v in enumerate(vs)]
    df = spark.createDataFrame(rows, "source_file string, line_no int, value string")
    got = sorted(tuple(r) for r in D.identical_files(df).collect())
    assert got == [("log_a.dat", "log_a.dat", 3, 3), ("log_b.dat", "log_a.dat", 3, 3),
                   ("log_d.dat", "log_a.dat", 3, 3)]
    kept = sorted({r.source_file for r in D.without_repeated_files(df).collect()})
    assert kept == ["log_a.dat", "log_c.dat", "log_e.dat"]
    # Repeated rows are part of a file's content; a null line isn't an empty one.
    odd = [(f, 1, v) for f in ("a", "b") for v in ("x", "x", "y")] + [("c", 1, None), ("d", 1, "")]
    got = D.identical_files(spark.createDataFrame(odd, df.schema)).collect()
    assert sorted(tuple(r) for r in got) == [("a", "a", 2, 3), ("b", "a", 2, 3)]


def test_log_text_is_not_shuffled_to_find_identical_files(spark):
    rows = [(f, 1, "x") for f in ("a", "b")]
    df = spark.createDataFrame(rows, "source_file string, line_no int, value string")
    plan = D.without_repeated_files(df)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_shared_ranks_with_ties_across_partitions(spark):
    rng = random.Random(5)
    rows = [(f"p{i:05d}", rng.choice([0, 0, 0, 5, 7, 7, 100, rng.randrange(1000)])) for i in range(3000)]
    df = spark.createDataFrame(rows, "phone string, total_flow bigint").repartition(13)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "17")
    try:
        got = {r.phone: (r.rank, r.dense_rank) for r in R.shared_ranks(df).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    totals = sorted({t for _, t in rows}, reverse=True)
    dense = {t: i + 1 for i, t in enumerate(totals)}
    larger = {t: sum(1 for _, u in rows if u > t) for t in totals}
    assert got == {p: (larger[t] + 1, dense[t]) for p, t in rows}


def test_grouped_numbering_with_a_huge_group_across_partitions(spark):
    rng = random.Random(9)
    rows = [(rng.choice(["a", "a", "a", "a", "b", "c", "d"]), f"k{i:05d}", rng.randrange(100)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, k string, v int").repartition(7)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "17")
    try:
        got = {r.k: r.pos for r in O.number_rows(
            df, [F.col("v").desc(), F.col("k").asc()], "pos", ["g"]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    want = {}
    for g in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        want.update({r[1]: i + 1 for i, r in enumerate(mine)})
    assert got == want


def test_numbering_and_ranks_of_empty_input(spark):
    empty = spark.createDataFrame([], "phone string, total_flow bigint, g string")
    assert O.number_rows(empty, [F.col("total_flow").desc()], "pos").collect() == []
    assert O.number_rows(empty, [F.col("total_flow").desc()], "pos", ["g"]).collect() == []
    assert R.shared_ranks(empty.select("phone", "total_flow")).collect() == []
    assert R.running_share(empty.select("phone", "total_flow")).collect() == []


def test_simple_lower_folds_each_character(spark):
    df = spark.createDataFrame([("WWW.Ab",), ("ΑΣ",), ("ασ",), ("İX",), ("😀É",), ("",), (None,)], "h string")
    got = [r.h for r in df.select(X.simple_lower(F.col("h")).alias("h")).collect()]
    assert got == ["www.ab", "ασ", "ασ", "ix", "😀é", "", None]
