"""Reports on subscribers and their groups against DuckDB statements and odd rows."""

import pytest

from flowtally.plans import audiences, subscribers, summaries, traffic
from tests.compare import duckdb_rows, same_rows, statement_for

CASES = [
    (subscribers, "subscriber_profiles"),
    (subscribers, "subscriber_retention"),
    (subscribers, "peak_concurrent_subscribers"),
    (summaries, "summary_run_changes"),
    (traffic, "traffic_cube"),
]


@pytest.mark.parametrize(("module", "name"), CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, tables, module, name):
    folder = request.getfixturevalue(tables)
    got = getattr(module, name)(spark, folder)
    same_rows([tuple(r) for r in got.collect()], duckdb_rows(statement_for(name), folder))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_similar_hosts_are_exact_and_nearly_all_found(spark, request, tables):
    folder = request.getfixturevalue(tables)
    got = {tuple(r) for r in audiences.similar_hosts(spark, folder).collect()}
    want = set(duckdb_rows(statement_for("similar_hosts"), folder))
    assert got <= want and len(got) >= 0.95 * len(want)


def test_similar_sets_of_all_sizes(spark):
    # Sets of 1 to 400 numbers, each beside one that it shares a known part with.
    rows, want = [("one", 0, 1), ("two", 0, 1)], {}
    for n in range(1, 101):
        first, second = range(0, 4 * n), range(n, 5 * n) if n % 2 else range(3 * n, 7 * n)
        for name, own in (("a", first), ("b", second)):
            rows += [(f"{name}{n:03}", n * 1000 + k, 1) for k in own for _ in range(1 + k % 2)]
        if n % 2:
            want[f"a{n:03}", f"b{n:03}"] = (3 * n, 0.6)
    sets = spark.createDataFrame(rows, "name string, number int, shared int")
    got = {(r[0], r[1]): (r[2], r[3]) for r in audiences.similar_sets(sets, "name", "number").collect()}
    assert got.items() <= want.items() and len(got) >= 0.95 * len(want)


def test_cube_spreads_sums_but_not_phones(spark, scratch, capsys):
    # Two phones, one of them twice in a network and once without a category.
    rows = [("a", "x:n1", "c1"), ("a", "x:n1", "c2"), ("a", "x:n2", ""), ("b", "x:n1", "c1"), ("b", "x:n1", "c1")]
    lines = [("f", k, "\t".join(["0", p, n, "", "", c, "1", "1", "1", "2", "200"])) for k, (p, n, c) in enumerate(rows)]
    spark.createDataFrame(lines, "source_file string, line_no int, value string").write.parquet(
        f"{scratch}/flow_lines.parquet"
    )
    cube = traffic.traffic_cube(spark, scratch)
    phones = {(r.by_day, r.by_network, r.by_category, r.network, r.category): r.phones for r in cube.collect()}
    assert phones[False, False, False, None, None] == phones[True, False, False, None, None] == 2
    assert phones[False, True, False, "n1", None] == phones[False, False, True, None, "c1"] == 2
    assert phones[False, True, False, "n2", None] == phones[False, False, True, None, None] == 1
    assert phones[False, True, True, "n1", "c2"] == phones[True, True, True, "n2", None] == 1
    capsys.readouterr()
    cube.explain()
    spread = [line for line in capsys.readouterr().out.splitlines() if "Expand [" in line]
    assert spread and not any("phone#" in line for line in spread)
