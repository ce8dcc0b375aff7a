"""Tests for the physical plan properties that jobs need in order to scale."""

import re

import pytest

from opstally.jobs import get_all_jobs
from opstally.operators import deployments, downloads, messages
from opstally.sources.tables import read_table
from tests.support import capture_executed_plans


def get_final_plan(df):
    """Execute the DataFrame and return its physical plan, excluding AQE's initial plans."""
    df.collect()
    plan_lines, initial_plan_indent = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        indent = len(line) - len(line.lstrip(" :+-"))
        if initial_plan_indent is None or indent < initial_plan_indent:
            initial_plan_indent = indent if "== Initial Plan ==" in line else None
            plan_lines.append(line)
    return "\n".join(plan_lines)


@pytest.mark.parametrize(
    "name",
    [
        "org_top_services_breakdown",
        "monthly_net_totals",
        "non_refund_service_buckets",
        "account_top_services",
        "org_kpi_sheet",
        "account_cost_forecast",
        "daily_cost_anomalies",
    ],
)
def test_ledger_is_scanned_once(spark, sample_dir, name):
    assert (
        get_final_plan(get_all_jobs()[name](spark, sample_dir)).count("FileScan") == 1
    )


def test_scan_uses_date_filter_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_final_plan(get_all_jobs()["service_month_pivot"](spark, sample_dir))
    assert "GreaterThanOrEqual(usage_date,2024-11-01)" in plan
    assert (
        "struct<usage_date:date,service:string,amortized_cost:decimal(28,10)>" in plan
    )
    assert "partial_sum" in plan


@pytest.mark.parametrize(
    "name",
    [
        "service_summary",
        "account_month_pivot",
        "image_retention",
        "request_routing",
        "source_ip_decisions",
        "ingress_flow_decisions",
        "stack_parameter_validation",
        "page_chain_audit",
        "peak_open_connections",
    ],
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(
    spark, awkward_dir, as_if_large, name
):
    plan = "".join(
        capture_executed_plans(
            spark, lambda: get_all_jobs()[name](spark, awkward_dir).collect()
        )
    )
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|EvalPython|InArrow|InPandas", plan
    )


def test_service_expansion_uses_equi_join(spark, awkward_dir):
    targets_df = deployments.parse_targets(
        read_table(spark, awkward_dir, "job_requests")
    )
    services_df = deployments.build_catalog(
        read_table(spark, awkward_dir, "config_rules")
    )
    assert "NestedLoop" not in get_final_plan(
        deployments.expand_services(targets_df, services_df)
    )


def test_content_column_is_pruned_when_bodies_are_disabled(spark, awkward_dir):
    requests_df = read_table(spark, awkward_dir, "edge_requests")
    files_df = read_table(spark, awkward_dir, "stored_objects")
    responses_df = downloads.build_project_responses(
        requests_df, files_df, root_folder=None, bodies=False
    )
    assert "content:binary" not in get_final_plan(responses_df)


def test_only_requested_files_are_encoded_or_parsed(spark, awkward_dir):
    requests_df = read_table(spark, awkward_dir, "edge_requests")
    files_df = read_table(spark, awkward_dir, "stored_objects")
    for expensive_op, result_df in {
        "base64": downloads.build_project_responses(
            requests_df, files_df, root_folder=None
        ),
        "arrowevalpython": get_all_jobs()["expired_certificate_downloads"](
            spark, awkward_dir
        ),
    }.items():
        plan = result_df._jdf.queryExecution().optimizedPlan().toString().lower()
        after_join, before_join = plan.split("join leftsemi")
        assert expensive_op in after_join and expensive_op not in before_join


def test_file_lookup_does_not_recompute_request_routing(
    spark, awkward_dir, as_if_large
):
    outcomes_df = get_all_jobs()["edge_request_outcomes"](spark, awkward_dir)
    assert not any("edge_requests" in file for file in outcomes_df.inputFiles())


def test_requested_dates_are_pushed_down_to_ledger_scan(spark, sample_dir):
    plans = capture_executed_plans(
        spark, lambda: get_all_jobs()["requested_cost_reports"](spark, sample_dir)
    )
    assert any("GreaterThanOrEqual(usage_date," in plan for plan in plans)


def test_filter_does_not_reparse_payloads(spark, awkward_dir):
    chat_df = messages.build_chat_messages(
        read_table(spark, awkward_dir, "socket_events")
    )
    parse_count = get_final_plan(chat_df).count("from_json")
    assert (
        parse_count
        and get_final_plan(chat_df.where("reason IS NULL")).count("from_json")
        == parse_count
    )
