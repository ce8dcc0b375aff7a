"""Cost analysis jobs, including reconciliation, allocation, forecasting and anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opstally.operators import (
    anomalies,
    forecasting,
    reconciliation,
    resources,
    segmentation,
    sketches,
)
from opstally.periods import DEFAULT_END, DEFAULT_START, ReportWindow, parse_day
from opstally.plans.costs.inputs import (
    read_monthly_costs,
    read_ledger,
    read_billing_lines,
    format_period_as_month,
)
from opstally.sources.tables import read_table


def refund_netting_gap(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Measure how netting reduces refunds from line level to account and organization level."""
    billing_lines = read_billing_lines(spark, data_dir, ReportWindow.parse(start, end))
    return format_period_as_month(reconciliation.compute_netting_gap(billing_lines))


def late_cost_restatement(
    spark: SparkSession, data_dir: str, *, issue_delay_days: int = 1
) -> DataFrame:
    """Compute restatements for monthly account reports affected by late-arriving billing lines."""
    ledger = read_ledger(spark, data_dir)
    return format_period_as_month(
        reconciliation.find_restatements(ledger, issue_delay_days)
    )


def monthly_cost_movers(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    top: int = 3,
) -> DataFrame:
    """Find the services with the largest month-over-month cost changes in each account."""
    window = ReportWindow.parse(start, end)
    monthly_costs = read_monthly_costs(spark, data_dir, window, "account_id")
    return format_period_as_month(
        reconciliation.find_largest_changes(monthly_costs, window, top)
    )


def cost_change_drivers(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Attribute each account's monthly cost change to usage, rates, starts, stops and credits."""
    window = ReportWindow.parse(start, end)
    return format_period_as_month(
        reconciliation.compute_change_drivers(
            read_billing_lines(spark, data_dir, window), window
        )
    )


def cost_by_project_tag(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Allocate monthly cost by the billed instance's Project tag and report unallocated cost."""
    billing_lines = read_billing_lines(spark, data_dir, ReportWindow.parse(start, end))
    instance_projects = resources.get_instance_projects(
        read_table(spark, data_dir, "resource_inventory")
    )
    return format_period_as_month(
        reconciliation.allocate_to_projects(billing_lines, instance_projects)
    )


def approx_billed_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct billed resource and account counts per service, monthly and overall."""
    return sketches.estimate_distinct_counts(read_ledger(spark, data_dir))


def approx_line_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of line cost for each service and month."""
    return format_period_as_month(
        sketches.estimate_line_cost_quantiles(read_ledger(spark, data_dir))
    )


def account_cost_forecast(
    spark: SparkSession, data_dir: str, *, month: str = DEFAULT_END
) -> DataFrame:
    """Forecast each account's cost for the month of the given date, using only earlier months."""
    ledger = read_ledger(spark, data_dir)
    return forecasting.forecast_month(ledger, parse_day(month, "month").replace(day=1))


def account_spend_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    segments: int = 5,
) -> DataFrame:
    """Cluster accounts by service mix for peer comparison."""
    billing_lines = read_billing_lines(spark, data_dir, ReportWindow.parse(start, end))
    return segmentation.segment_accounts(billing_lines, segments)


def daily_cost_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 5.0,
    as_of: str | None = None,
) -> DataFrame:
    """Score daily service costs against their trend and weekly seasonality, and flag outliers."""
    as_of_date = parse_day(as_of, "as-of date") if as_of else None
    return anomalies.score_days(read_ledger(spark, data_dir), threshold, as_of_date)


def metered_cost_incidents(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 5.0,
    as_of: str | None = None,
) -> DataFrame:
    """Detect spikes, gaps, stops and level shifts in daily metered services, with cost impact."""
    as_of_date = parse_day(as_of, "as-of date") if as_of else None
    daily_scores = anomalies.score_days(
        read_table(spark, data_dir, "metered_costs"), threshold, as_of_date
    )
    return anomalies.detect_incidents(daily_scores)
