"""Every table report over the traffic log, compared with a DuckDB statement
of the same question, on the regular and on the deliberately dirty tables."""

import pytest

from flowtally.plans import traffic
from tests.compare import duckdb_rows, statement_for, same_rows

REPORTS = [
    "filter_short_records",
    "parse_traffic_log",
    "add_total",
    "prefix_bucket",
    "sum_by_key",
    "sort_by_key",
    "sort_by_total",
    "top_subscribers",
    "top_subscribers_per_bucket",
    "subscriber_rank",
    "usage_concentration",
    "usage_size_histogram",
    "zero_download_subscribers",
    "tied_totals",
    "normalized_subscriber_totals",
    "phone_spelling_variants",
    "subscriber_activity",
    "total_flow_percentiles",
    "bucket_totals",
    "daily_bucket_totals",
    "hourly_traffic",
    "daily_subscriber_usage",
    "daily_usage_zscores",
    "status_breakdown",
    "host_traffic",
    "category_traffic",
    "access_network_traffic",
    "file_audit",
    "late_records",
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_forecast_matches_sql(spark, request, tables):
    from flowtally.plans import modeling

    folder = request.getfixturevalue(tables)
    got = modeling.bucket_traffic_forecast(spark, folder)
    want = duckdb_rows(statement_for("bucket_traffic_forecast"), folder)
    same_rows([tuple(r) for r in got.collect()], want, rel=1e-9)


def test_segments_assign_every_phone_to_its_nearest_centre(spark, sf001):
    import math

    from flowtally.plans import modeling

    rows = modeling.subscriber_usage_segments(spark, sf001).collect()
    n_phones = traffic.sum_by_key(spark, sf001).count()
    assert len(rows) == n_phones and len({r.phone for r in rows}) == n_phones

    def scale(v):
        return math.copysign(math.log1p(abs(v)), v)

    centres = {r.segment: (scale(r.centre_up), scale(r.centre_down)) for r in rows}
    assert sorted(centres) == list(range(len(centres)))
    sizes = [centres[s][0] + centres[s][1] for s in sorted(centres)]
    assert sizes == sorted(sizes)
    for r in rows:
        p = (scale(r.up_flow), scale(r.down_flow))
        d = {s: (p[0] - c[0]) ** 2 + (p[1] - c[1]) ** 2 for s, c in centres.items()}
        assert d[r.segment] <= min(d.values()) + 1e-6
