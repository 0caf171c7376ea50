"""Laws that tie the reports together, checked on the regular and dirty tables."""

import pytest
from pyspark.sql import functions as F

from flowtally.operators import measures as M
from flowtally.operators import ordering as O
from flowtally.operators import records as REC
from flowtally.plans import traffic

TABLES = ["sf001", "odd"]


def totals(df, cols=("up_flow", "down_flow")):
    return tuple(df.agg(*[F.sum(c) for c in cols]).collect()[0])


@pytest.mark.parametrize("tables", TABLES)
def test_breakdowns_conserve_the_grand_totals(spark, request, tables):
    folder = request.getfixturevalue(tables)
    grand = totals(traffic.sum_by_key(spark, folder))
    for name in ["status_breakdown", "hourly_traffic", "daily_subscriber_usage",
                 "daily_bucket_totals", "bucket_totals", "normalized_subscriber_totals",
                 "file_audit"]:
        assert totals(getattr(traffic, name)(spark, folder)) == grand, name


@pytest.mark.parametrize("tables", TABLES)
def test_doubling_the_input_doubles_every_sum(spark, request, tables):
    folder = request.getfixturevalue(tables)
    lines = traffic.flow_lines(spark, folder)
    once = {r.phone: (r.up_flow, r.down_flow) for r in
            M.sum_by_key(REC.parse_traffic_log(lines, keep=[])).collect()}
    twice = {r.phone: (r.up_flow, r.down_flow) for r in
             M.sum_by_key(REC.parse_traffic_log(lines.unionAll(lines), keep=[])).collect()}
    assert twice == {p: (2 * u, 2 * d) for p, (u, d) in once.items()}


@pytest.mark.parametrize("tables", TABLES)
def test_rankings_are_permutations(spark, request, tables):
    folder = request.getfixturevalue(tables)
    summary = {tuple(r) for r in traffic.sum_by_key(spark, folder).collect()}
    for ranked in [traffic.sort_by_total(spark, folder), traffic.sort_by_key(spark, folder)]:
        rows = ranked.collect()
        assert {tuple(r)[:4] for r in rows} == summary
        assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))
    by_total = sorted(traffic.sort_by_total(spark, folder).collect(), key=lambda r: r.position)
    keys = [(-r.total_flow, r.phone.encode("utf-8"), r.up_flow) for r in by_total]
    assert keys == sorted(keys)


@pytest.mark.parametrize("tables", TABLES)
def test_numbering_does_not_depend_on_input_partitioning(spark, request, tables):
    folder = request.getfixturevalue(tables)
    summary = traffic.sum_by_key(spark, folder)
    a = {(r.phone, r.position) for r in O.sort_by_total(summary.repartition(1)).collect()}
    b = {(r.phone, r.position) for r in O.sort_by_total(summary.repartition(13)).collect()}
    assert a == b
