"""Per-day totals built piece by piece, and the merged totals table."""

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException

from flowtally.plans import incremental as INC

T = "\t"


def log_lines(spark, rows):
    return spark.createDataFrame(rows, "source_file string, line_no int, value string")


LINES = [
    ("log_20260302101010_a.dat", 1, T.join(["t", "A", "1", "2", "200"])),
    ("log_20260302101010_a.dat", 2, T.join(["t", "A", "1", "2", "200"])),
    ("log_20260303101010_b.dat", 1, T.join(["t", "B", "5", "5", "200"])),
    ("log_20260303101010_b.dat", 2, "short"),
    ("other.dat", 1, T.join(["t", "A", "7", "0", "200"])),
    ("log_20261399000000_c.dat", 1, T.join(["t", "C", "1", "1", "200"])),
]
EXPECTED = sorted([
    (dt.date(2026, 3, 2), "A", 2, 4, 6),
    (dt.date(2026, 3, 3), "B", 5, 5, 10),
    (None, "A", 7, 0, 7),
    (None, "C", 1, 1, 2),
], key=repr)


def current(spark, table):
    return sorted((tuple(r) for r in INC.current_daily_totals(spark, table).collect()), key=repr)


def test_days_in_any_order_recomputed_and_resumed(spark, scratch):
    lines = log_lines(spark, LINES)
    table = os.path.join(scratch, "daily")
    assert INC.build_daily_totals(spark, lines, table, [dt.date(2026, 3, 3)]) == [dt.date(2026, 3, 3)]
    INC.build_daily_totals(spark, lines, table, [None])
    INC.build_daily_totals(spark, lines, table, [dt.date(2026, 3, 3)])  # recompute one day
    built = INC.build_daily_totals(spark, lines, table)  # resume: only the missing day
    assert built == [dt.date(2026, 3, 2)]
    assert INC.build_daily_totals(spark, lines, table) == []
    assert current(spark, table) == EXPECTED
    other = os.path.join(scratch, "daily2")
    INC.build_daily_totals(spark, lines, other)
    assert current(spark, other) == EXPECTED


def test_ordinary_reads_count_a_recomputed_day_once(spark, scratch):
    lines, table = log_lines(spark, LINES), os.path.join(scratch, "daily")
    INC.build_daily_totals(spark, lines, table)
    INC.build_daily_totals(spark, lines, table, [dt.date(2026, 3, 3), None])
    plain = spark.read.parquet(table).select("day", "phone", "up_flow", "down_flow", "total_flow")
    assert sorted((tuple(r) for r in plain.collect()), key=repr) == EXPECTED == current(spark, table)


def test_recomputing_a_day_replaces_only_that_day(spark, scratch):
    table = os.path.join(scratch, "daily")
    INC.build_daily_totals(spark, log_lines(spark, LINES), table)
    changed = LINES + [("log_20260303111111_d.dat", 1, T.join(["t", "B", "1", "1", "200"]))]
    INC.build_daily_totals(spark, log_lines(spark, changed), table, [dt.date(2026, 3, 3)])
    got = {(r[0], r[1]): r[2:] for r in current(spark, table)}
    assert got[(dt.date(2026, 3, 3), "B")] == (6, 6, 12)
    assert got[(dt.date(2026, 3, 2), "A")] == (2, 4, 6)


SUMMARY = [(T.join(["A", "10", "10", "999"]),), (T.join(["Z", "1", "1"]),), (T.join(["A", "1", "1"]),)]


def totals(spark, table):
    return sorted(tuple(r) for r in INC.current_totals(spark, table).collect())


def test_seed_merge_and_repeat(spark, scratch):
    table = os.path.join(scratch, "totals")
    seed = spark.createDataFrame(SUMMARY, "value string")
    assert INC.seed_totals(spark, table, seed)
    assert not INC.seed_totals(spark, table, seed)
    batch = log_lines(spark, LINES)
    assert INC.merge_into_totals(spark, table, batch, "batch-1")
    after = totals(spark, table)
    assert after == [("A", 20, 15, 35), ("B", 5, 5, 10), ("C", 1, 1, 2), ("Z", 1, 1, 2)]
    assert not INC.merge_into_totals(spark, table, batch, "batch-1")
    assert totals(spark, table) == after


def test_failed_merge_leaves_table_as_before(spark, scratch):
    table = os.path.join(scratch, "totals")
    INC.seed_totals(spark, table, spark.createDataFrame(SUMMARY, "value string"))
    before = totals(spark, table)
    bad = log_lines(spark, [("log_x.dat", 1, T.join(["t", "A", "1.5", "2", "200"]))])
    with pytest.raises(PySparkException):
        INC.merge_into_totals(spark, table, bad, "bad-batch")
    assert totals(spark, table) == before
    # The failed batch was not recorded, so a corrected batch of that name merges.
    good = log_lines(spark, [("log_x.dat", 1, T.join(["t", "A", "1", "2", "200"]))])
    assert INC.merge_into_totals(spark, table, good, "bad-batch")
