"""Cost report tables and charts, based on amortized cost with refunds identified by sign."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opstally.functions.basics import non_foldable_key
from opstally.operators import categories, charts, costs, kpis, pivots
from opstally.periods import DEFAULT_END, DEFAULT_START, ReportWindow
from opstally.plans.costs.inputs import (
    read_monthly_costs,
    read_billing_lines,
    format_period_as_month,
)
from opstally.sources.tables import read_table


def org_top_services_breakdown(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    top: int = categories.REPORT_TOP,
) -> DataFrame:
    """Break down monthly spend into the top services, all other services and refunds."""
    monthly_costs = read_monthly_costs(
        spark, data_dir, ReportWindow.parse(start, end), cost="amortized_cost"
    )
    return format_period_as_month(categories.monthly_breakdown(monthly_costs, top))


def month_category_pivot(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    top: int = categories.REPORT_TOP,
) -> DataFrame:
    """Pivot the organization's charges by month and category, highest-cost service first."""
    monthly_costs = read_monthly_costs(
        spark, data_dir, ReportWindow.parse(start, end), cost="amortized_cost"
    )
    return format_period_as_month(pivots.month_by_category(monthly_costs, top))


def account_chart_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    top: int = categories.REPORT_TOP,
) -> DataFrame:
    """Build stacked bar segments, with offsets and labels, for each account's top services."""
    window = ReportWindow.parse(start, end)
    monthly_costs = read_monthly_costs(
        spark, data_dir, window, "account_id", cost="amortized_cost"
    )
    return _build_chart_segments(monthly_costs, ["account_id"], top)


def org_chart_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    top: int = categories.REPORT_TOP,
) -> DataFrame:
    """Build stacked bar segments, with offsets and labels, for the organization's top services."""
    monthly_costs = read_monthly_costs(
        spark, data_dir, ReportWindow.parse(start, end), cost="amortized_cost"
    )
    # Pre-aggregate to the top services plus a remainder, so the single chart stacks only a few rows.
    charges = categories.monthly_breakdown(monthly_costs, top).filter("kind = 'charge'")
    org_charges = charges.withColumn(
        "scope", non_foldable_key(costs.ORGANIZATION_SCOPE)
    )
    return _build_chart_segments(
        org_charges.withColumnRenamed("category", "service"), ["scope"], top + 1
    )


def _build_chart_segments(
    monthly_costs: DataFrame, by: list[str], top: int
) -> DataFrame:
    segments = categories.report_segments(monthly_costs, by, top)
    return format_period_as_month(
        charts.flag_labelled(charts.stack_segments(segments, by))
    )


def monthly_net_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    keep_refund_only: bool = False,
) -> DataFrame:
    """Compute monthly charges, refunds and net cost for the organization and each account."""
    monthly_costs = read_monthly_costs(
        spark, data_dir, ReportWindow.parse(start, end), "account_id"
    )
    return format_period_as_month(
        costs.net_totals(costs.union_scopes(monthly_costs), ["scope"], keep_refund_only)
    )


def service_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Rank services by amortized cost, with refunds, unblended cost and a grand total row."""
    return costs.ranked_service_summary(
        read_monthly_costs(spark, data_dir, ReportWindow.parse(start, end))
    )


def service_month_pivot(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Pivot the organization's amortized cost by service and month."""
    window = ReportWindow.parse(start, end)
    return pivots.service_by_month(
        read_monthly_costs(spark, data_dir, window), window.months
    )


def service_totals_by_basis(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Compute each service's total under all three refund definitions to expose discrepancies."""
    return costs.service_totals(
        read_monthly_costs(spark, data_dir, ReportWindow.parse(start, end))
    )


def window_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Compute organization and account KPIs: total, calendar-month average and service count."""
    window = ReportWindow.parse(start, end)
    monthly_costs = read_monthly_costs(spark, data_dir, window, "account_id")
    return kpis.report_kpis(costs.union_scopes(monthly_costs), window, ["scope"])


def report_kpi_sheets(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Format the KPIs shown above the organization chart and each account chart."""
    kpi_values = window_kpis(spark, data_dir, start=start, end=end)
    return kpis.build_kpi_sheet(kpi_values, kpis.REPORT_SHEET, ["scope"])


def active_accounts(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Return the accounts that have billing lines in the report window, with their names."""
    account_ids = read_billing_lines(
        spark, data_dir, ReportWindow.parse(start, end)
    ).select("account_id")
    directory = read_table(spark, data_dir, "linked_accounts")
    return costs.with_account_names(account_ids.distinct(), directory)
