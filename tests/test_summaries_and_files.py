"""Summary-line reports and duplicate-file detection against DuckDB."""

import pytest

from flowtally.plans import summaries, traffic
from tests.compare import duckdb_rows, statement_for, same_rows

CASES = [
    (summaries, "parse_traffic_summary"),
    (summaries, "merge_summary_runs"),
    (summaries, "summary_total_mismatches"),
    (traffic, "duplicate_log_files"),
    (traffic, "summary_without_duplicate_files"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, tables, module, name):
    folder = request.getfixturevalue(tables)
    got = getattr(module, name)(spark, folder)
    want = duckdb_rows(statement_for(name), folder)
    same_rows([tuple(r) for r in got.collect()], want)
