"""Test cost jobs on small ledgers against hand-computed results."""

from datetime import UTC, date, datetime

import pytest

from opstally.plans.costs import backlog, dashboard, insights, ledger, summaries
from opstally.streaming import operations
from tests.support import timestamp_at, make_billing_line, collect_tuples, write_tables

NOVEMBER, DECEMBER = "2024-11-01", "2024-12-31"


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    """Write a ledger with ten tied services, two tied accounts, refunds, and lines just outside the window."""
    lines = [make_billing_line("01", NOVEMBER, f"s{index}", 50) for index in range(10)]
    lines += [
        make_billing_line("01", DECEMBER, "s0", 1),
        make_billing_line("01", DECEMBER, "Refund", -1),
    ]
    lines += [
        make_billing_line("02", DECEMBER, "s1", 520),
        make_billing_line("02", DECEMBER, "refunded", -20),
    ]
    lines += [make_billing_line("3", "2025-04-30", "s9", 0)]
    lines += [
        make_billing_line("04", "2024-10-31", "s9", 999),
        make_billing_line("04", "2025-05-01", "s9", 999),
    ]
    account_names = [("01", ""), ("01", ""), ("02", None), ("04", "Idle")]
    accounts = [
        {"account_id": account_id, "account_name": name}
        for account_id, name in account_names
    ]
    data_dir = tmp_path_factory.mktemp("worked")
    return write_tables(data_dir, cost_ledger=lines, linked_accounts=accounts)


def test_active_accounts(spark, data):
    assert collect_tuples(summaries.active_accounts(spark, data)) == {
        ("01", "", True),
        ("02", "Account 02", True),
        ("3", "Account 3", False),
    }


def test_account_chart_groups_last_tied_service_as_others_and_labels_costs_above_50(
    spark, data
):
    segments_df = summaries.account_chart_segments(spark, data).filter(
        "rank IN (1, 9, 10)"
    )
    assert collect_tuples(segments_df) == {
        ("01", "2024-11", "s0", 1, 50, 0, 25, False),
        ("01", "2024-11", "s8", 9, 50, 400, 425, False),
        ("01", "2024-11", "Others", 10, 50, 450, 475, False),
        ("01", "2024-12", "s0", 1, 1, 0, 0.5, False),
        ("01", "2024-12", "s8", 9, 0, 1, 1, False),
        ("01", "2024-12", "Others", 10, 0, 1, 1, False),
        ("02", "2024-12", "s1", 1, 520, 0, 260, True),
        ("3", "2025-04", "s9", 1, 0, 0, 0, False),
    }


def test_month_category_pivot_columns_follow_legend_order(spark, data):
    legend = "s1|s0|s2|s3|s4|s5|s6|s7|s8"
    assert collect_tuples(summaries.month_category_pivot(spark, data)) == {
        ("2024-11", legend, *[50] * 10),
        ("2024-12", legend, 520, 1, *[0] * 8),
        ("2025-04", legend, *[0] * 10),
    }
    december_df = summaries.month_category_pivot(
        spark, data, start="2024-12-01", end="2025-01-01"
    )
    assert collect_tuples(december_df) == {("2024-12", "s1|s0", 520, 1, *[None] * 7, 0)}


def test_refund_classification_under_each_definition(spark, data):
    totals_df = summaries.service_totals_by_basis(spark, data).filter("service < 's1'")
    assert collect_tuples(totals_df) == {
        ("Refund", 0, -1, -1, True, True, None),
        ("refunded", 0, -20, -20, True, False, -20),
        ("s0", 51, 0, 51, False, False, 51),
    }
    buckets_df = dashboard.non_refund_service_buckets(spark, data).filter(
        "category != service"
    )
    assert collect_tuples(buckets_df, "service") == {("s8",), ("s9",), ("refunded",)}


def test_dashboard_pivots_and_kpi_sheet(spark, data):
    assert collect_tuples(dashboard.account_month_pivot(spark, data)) == {
        ("01", "", 1, 500, 500, 0, 0, 0, 0, 0),
        ("02", "02", 2, 500, 0, 500, 0, 0, 0, 0),
        ("3", "3", 3, 0, 0, 0, 0, 0, 0, 0),
    }
    services_df = dashboard.account_service_pivot(spark, data).filter(
        "rank NOT BETWEEN 4 AND 9"
    )
    assert collect_tuples(services_df.filter("account_id = '01'")) == {
        ("01", "Other", 1, 100, 100, 0, 0, 0, 0, 0),
        ("01", "s0", 2, 51, 50, 1, 0, 0, 0, 0),
        ("01", "s1", 3, 50, 50, 0, 0, 0, 0, 0),
        ("01", "Refund", 10, -1, 0, -1, 0, 0, 0, 0),
    }
    assert collect_tuples(dashboard.org_kpi_sheet(spark, data)) == {
        ("Total Cost", 1, "$1,000.00"),
        ("Monthly Average", 2, "$333.33"),
        ("Number of Accounts", 3, "3"),
        ("Unique Services", 4, "11"),
    }


def test_other_is_ranked_by_cost_and_ten_percent_threshold_is_exclusive(spark, data):
    segments_df = dashboard.account_top_services(spark, data).filter(
        "account_id = '01' AND rank IN (1, 8)"
    )
    assert collect_tuples(segments_df.drop("account_id")) == {
        ("2024-11", "Other", 1, 150, 0, True, True),
        ("2024-11", "s6", 8, 50, 450, True, False),
        ("2024-12", "Other", 1, -1, 0, False, False),
        ("2024-12", "s6", 8, 0, 0, False, False),
    }


def test_stack_segments_cover_every_account_and_billed_month(spark, data):
    segments_df = dashboard.account_stack_segments(spark, data).filter(
        "account_id != '01'"
    )
    assert collect_tuples(segments_df) == {
        ("02", "2024-11", 2, 0, 500, 500, False, False, None),
        ("02", "2024-12", 2, 500, 0, 250, True, True, "$500"),
        ("02", "2025-04", 2, 0, 0, 0, False, False, None),
        ("3", "2024-11", 3, 0, 500, 500, False, False, None),
        ("3", "2024-12", 3, 0, 500, 500, False, False, None),
        ("3", "2025-04", 3, 0, 0, 0, False, False, None),
    }


def test_cost_movers_include_new_and_discontinued_services(spark, data):
    movers_df = insights.monthly_cost_movers(spark, data).filter("account_id = '01'")
    assert collect_tuples(movers_df.drop("account_id")) == {
        ("2024-12", 1, "s1", 0, 50, -50),
        ("2024-12", 2, "s2", 0, 50, -50),
        ("2024-12", 3, "s3", 0, 50, -50),
        ("2025-01", 1, "Refund", 0, -1, 1),
        ("2025-01", 2, "s0", 0, 1, -1),
    }


def test_duplicate_lines_are_counted_and_credits_net_at_every_grain(spark, tables):
    amounts = [("a", -4), ("a", -4), ("a", 3), ("b", 2)]
    data = tables(
        cost_ledger=[
            make_billing_line(account, NOVEMBER, "x", cost) for account, cost in amounts
        ]
    )
    assert collect_tuples(insights.refund_netting_gap(spark, data)) == {
        ("2024-11", "x", 8, 5, 1, 3, 2)
    }
    assert collect_tuples(ledger.ledger_month_load(spark, data)) == {
        ("2024-11", 4, 2, -3, -3, timestamp_at(0))
    }
    totals_df = operations.ledger_totals_stream(spark, data)
    assert collect_tuples(totals_df, "account_id", "refund", "line_count") == {
        ("a", 5, 3),
        ("b", 0, 1),
    }


def test_line_is_late_only_if_delivered_after_issue_time(spark, tables):
    issued_at = datetime(2024, 12, 2, tzinfo=UTC)
    late_ts = issued_at.replace(microsecond=1)
    amounts = [
        ("a", 7, issued_at),
        ("a", 2, late_ts),
        ("a", -2, late_ts),
        ("b", 1, issued_at),
        ("c", 3, late_ts),
    ]
    lines = [
        make_billing_line(account, NOVEMBER, "x", cost, delivered_at=ts)
        for account, cost, ts in amounts
    ]
    assert collect_tuples(
        insights.late_cost_restatement(spark, tables(cost_ledger=lines))
    ) == {
        ("a", "2024-11", 7, 0, 2, 7, late_ts),
        ("c", "2024-11", 0, 3, 1, 3, late_ts),
    }


def test_line_is_allocated_once_to_first_project_tag_of_instance(spark, tables):
    tags = [("i-1", "Project", "b"), ("i-1", "Project", "a"), ("i-1", "Project", "")]
    instances = [
        {"instance_id": instance_id, "tags": [{"tag_key": key, "tag_value": value}]}
        for instance_id, key, value in [*tags, ("i-2", "project", "a")]
    ]
    costs = {"i-1": 1, "i-2": 2, "i-3": 4, None: 8}
    data = tables(
        resource_inventory=[
            {"resource_id": "r", "kind": "reservation", "instances": instances}
        ],
        cost_ledger=[
            make_billing_line("a", NOVEMBER, "x", costs[resource], resource_id=resource)
            for resource in costs
        ],
    )
    assert collect_tuples(insights.cost_by_project_tag(spark, data).drop("month")) == {
        ("tagged", "a", 1, 1),
        ("untagged", "", 2, 1),
        ("no_instance", "", 12, 2),
    }


def test_report_dates_are_normalized_defaulted_and_clamped(spark, tables):
    raw_dates = [
        (None, None),
        ("2023-1-31", "2024-2-29\u200b"),
        ("2024-01-01", "2025-01-01"),
    ]
    raw_dates += [("", "x"), ("2025-01-01", "2025-02-29"), ("2025-01-01", "2025-1-1")]
    base_request = {
        "requested_at": datetime(2025, 3, 31, 0, 1, tzinfo=UTC),
        "kind": "report",
    }
    requests = [
        {
            **base_request,
            "request_id": request_id,
            "report": {"start_date": start, "end_date": end},
        }
        for request_id, (start, end) in enumerate(raw_dates)
    ]
    new_year = date(2025, 1, 1)
    assert collect_tuples(
        backlog.report_date_validation(spark, tables(job_requests=requests))
    ) == {
        (0, date(2024, 9, 30), date(2025, 3, 31), "ok", 6, False, date(2025, 3, 31)),
        (1, date(2023, 1, 31), date(2024, 2, 29), "ok", 13, True, date(2024, 2, 29)),
        (2, date(2024, 1, 1), new_year, "ok", 12, False, date(2024, 12, 31)),
        (3, None, None, "bad_start", None, None, None),
        (4, new_year, None, "bad_end", None, None, None),
        (5, new_year, new_year, "bad_order", None, None, None),
    }
