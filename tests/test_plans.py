"""Physical plans of the core reports: no Python evaluation, only the needed
columns read, and no exchange into a single partition."""

import pytest

from flowtally.plans import summaries, traffic

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["sum_by_key", "bucket_totals", "hourly_traffic", "daily_subscriber_usage", "file_audit",
     "status_breakdown", "access_network_traffic", "top_subscribers", "top_subscribers_per_bucket",
     "late_records", "normalized_subscriber_totals"],
)
def test_reports_stay_in_the_jvm_and_read_only_what_they_use(spark, sf001, name):
    plan = plan_text(getattr(traffic, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "SinglePartition" not in plan, plan
    expected = {
        "file_audit": "struct<source_file:string,value:string>",
        "late_records": "struct<source_file:string,line_no:int,value:string>",
    }.get(name, "struct<value:string>")
    assert f"ReadSchema: {expected}" in plan, plan


def test_summary_checks_read_only_their_columns(spark, sf001):
    plan = plan_text(summaries.merge_summary_runs(spark, sf001))
    assert "struct<value:string>" in plan and "SinglePartition" not in plan


def test_per_bucket_top_list_limits_before_the_shuffle(spark, sf001):
    plan = plan_text(traffic.top_subscribers_per_bucket(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2, plan
