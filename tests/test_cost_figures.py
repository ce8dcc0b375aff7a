"""Test cost metrics on ledgers small enough to verify by hand."""

import pytest

from opstally.operators import categories, pivots
from opstally.periods import ReportWindow
from opstally.plans.costs import dashboard, summaries
from tests.support import make_billing_line, collect_tuples, write_tables

WINDOW = {"start": "2024-11-01", "end": "2025-03-01"}


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    lines = [
        make_billing_line("a", "2024-11-05", "compute", 100),
        make_billing_line("a", "2024-11-20", "compute", -30),
        make_billing_line("b", "2024-11-07", "compute", 50),
        make_billing_line("a", "2024-11-09", "storage", 40),
        make_billing_line("b", "2024-11-09", "storage", -60),
        make_billing_line("a", "2024-12-01", "storage", 80),
        make_billing_line("b", "2024-12-02", "network", 80),
        make_billing_line("b", "2024-12-03", "dns", 0),
        make_billing_line("a", "2025-01-15", "Refund: Credits", -25),
        make_billing_line("a", "2025-03-01", "compute", 999),
    ]
    return write_tables(tmp_path_factory.mktemp("ledger"), cost_ledger=lines)


def test_breakdown_classifies_by_monthly_net_cost_and_breaks_ties_by_name(
    spark, ledger
):
    assert collect_tuples(
        summaries.org_top_services_breakdown(spark, ledger, top=2, **WINDOW)
    ) == {
        ("2024-11", "charge", "compute", 120),
        ("2024-11", "refund", "Refunds/Credits", -20),
        ("2024-12", "charge", "network", 80),
        ("2024-12", "charge", "Others", 80),
        ("2025-01", "refund", "Refunds/Credits", -25),
    }


@pytest.mark.parametrize(
    "keep, extra", [(False, set()), (True, {("2025-01", 0, -25, -25)})]
)
def test_refund_only_months_are_included_when_requested(spark, ledger, keep, extra):
    totals_df = summaries.monthly_net_totals(
        spark, ledger, keep_refund_only=keep, **WINDOW
    )
    org_df = totals_df.filter("scope = 'organization_summary'").drop("scope")
    assert (
        collect_tuples(org_df)
        == {("2024-11", 120, -20, 100), ("2024-12", 160, 0, 160)} | extra
    )


def test_averages_use_calendar_months_in_reports_and_observed_months_in_dashboard(
    spark, ledger
):
    assert ("organization_summary", 235, 4, 58.75, 5) in collect_tuples(
        summaries.window_kpis(spark, ledger, **WINDOW)
    )
    kpis_df = dashboard.account_kpis(spark, ledger, **WINDOW)
    assert collect_tuples(kpis_df, "account_id", "months", "average_text") == {
        ("a", 3, "$55.00"),
        ("b", 2, "$35.00"),
    }


def test_remainder_merges_into_existing_other_category_in_top_n(spark):
    bucketed_df = spark.sql("""SELECT 'a' AS account_id, DATE '2025-01-01' AS period, *
           FROM VALUES ('x', 100), ('Other', 90), ('y', 10) AS t(category, cost)""")
    segments_df = categories.dashboard_segments(bucketed_df, ["account_id"], n=2)
    assert collect_tuples(segments_df, "category", "rank", "cost") == {
        ("x", 1, 100),
        ("Other", 2, 100),
    }


def test_pivot_columns_match_report_window_and_support_month_titles(spark, ledger):
    pivot_df = summaries.service_month_pivot(
        spark, ledger, start="2024-12-02", end="2025-01-16"
    )
    assert ("dns", 0, None) in collect_tuples(pivot_df)
    titled_df = pivots.with_month_titles(
        pivot_df, ReportWindow.parse("2024-12-2", "2025-1-16").months
    )
    assert titled_df.columns == ["service", "December 2024", "January 2025"]


def test_shares_are_null_when_subtotal_is_zero(spark, tables):
    data_dir = tables(
        cost_ledger=[
            make_billing_line("a", "2025-01-01", "x", 5),
            make_billing_line("a", "2025-01-01", "y", -5),
        ]
    )
    assert collect_tuples(dashboard.top_service_shares(spark, data_dir)) == {
        ("x", 1, 5, None),
        ("y", 2, -5, None),
    }
