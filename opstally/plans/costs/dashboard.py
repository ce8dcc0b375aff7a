"""Cost dashboard jobs, which use unblended cost and identify refunds by service name."""

from __future__ import annotations

import warnings

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opstally.operators import categories, charts, costs, kpis, pivots
from opstally.periods import (
    DEFAULT_END,
    DEFAULT_START,
    MAX_RECOMMENDED_MONTHS,
    ReportWindow,
)
from opstally.plans.costs.inputs import (
    read_monthly_costs,
    read_billing_lines,
    format_period_as_month,
)
from opstally.runtime import materialize, run_together
from opstally.sinks.tables import repartition_by_account, save_tables
from opstally.sources.tables import SCHEMAS, empty_table, read_table


def cost_dashboard_report(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: str = DEFAULT_END,
    start: str | None = None,
    end: str | None = None,
    output: str | None = None,
    csv: bool = False,
    sheets_by_account: bool = False,
) -> DataFrame:
    """Write the dashboard's raw data, three per-account tables and three overall tables.

    The dates default to the six months up to ``as_of``. Account names fall back to IDs if the
    account directory is unreadable; an unreadable ledger fails the run. Tables are written to
    ``cost_data_<start month>_to_<end month>``, with ``raw_data`` partitioned into one sheet per
    account. ``sheets_by_account`` also partitions ``account_services`` and ``account_summary``,
    and ``csv`` adds a CSV copy of every table. Returns ``raw_data``.
    """
    window = ReportWindow.up_to(as_of, start, end)
    if window.whole_months > MAX_RECOMMENDED_MONTHS:
        warnings.warn(
            f"The window spans {window.whole_months} whole months", stacklevel=2
        )
    monthly_costs, account_directory = run_together(
        spark,
        [
            lambda: _materialize_dashboard_costs(spark, data_dir, window),
            lambda: _read_account_directory_or_empty(spark, data_dir),
        ],
    )

    def categorize_costs() -> tuple[DataFrame, DataFrame]:
        categorized = categories.bucket_services_eagerly(monthly_costs)
        totals = categorized.groupBy("account_id", "period", "category").agg(
            F.sum("cost").alias("cost")
        )
        return categorized, materialize(totals, "dashboard-categories")

    (categorized, category_totals), ranked_accounts = run_together(
        spark,
        [
            categorize_costs,
            lambda: _rank_accounts(monthly_costs, account_directory, window),
        ],
    )
    raw_data = costs.with_account_names(
        categorized, account_directory, prefix=""
    ).select(
        "account_id", "period", "service", "category", "cost", "unit", "account_name"
    )
    pivoted = pivots.category_by_month(category_totals, window.months)
    services = pivots.with_month_titles(pivoted, window.months)
    sheets = _build_account_sheets(category_totals)
    tables = {
        "raw_data": repartition_by_account(raw_data, "period", "service"),
        "account_services": (
            repartition_by_account(services, "rank") if sheets_by_account else services
        ),
        "account_summary": (
            repartition_by_account(sheets, "position") if sheets_by_account else sheets
        ),
        "monthly_by_account": ranked_accounts,
        "top_services": categories.top_category_shares(category_totals),
        "summary": _build_overall_sheet(category_totals),
    }
    folder = f"cost_data_{window.start:%Y%m}_to_{window.end:%Y%m}"
    tables_by_path = {f"{folder}/{name}": df for name, df in tables.items()}
    return save_tables(
        output, tables_by_path, csv, together=[folder], returned=[f"{folder}/raw_data"]
    )[0]


def _materialize_dashboard_costs(
    spark: SparkSession, data_dir: str, window: ReportWindow
) -> DataFrame:
    # Group by unit first so that Spark can use hash aggregation on the ledger scan.
    costs_by_unit = read_monthly_costs(
        spark, data_dir, window, "account_id", "unit", cost="unblended_cost"
    )
    monthly_costs = costs_by_unit.groupBy("account_id", "period", "service").agg(
        F.sum("cost").alias("cost"), F.min("unit").alias("unit")
    )
    return materialize(monthly_costs, "dashboard-cells")


def _read_account_directory_or_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    try:
        return materialize(
            read_table(spark, data_dir, "linked_accounts"), "account-directory"
        )
    except (PySparkException, Py4JJavaError) as error:
        warnings.warn(f"Going on without account names: {error}", stacklevel=3)
        return empty_table(spark, SCHEMAS["linked_accounts"])


def _build_account_sheets(categorized: DataFrame) -> DataFrame:
    return kpis.build_dashboard_sheet(categorized, kpis.ACCOUNT_SHEET, ["account_id"])


def _build_overall_sheet(categorized: DataFrame) -> DataFrame:
    return kpis.build_dashboard_sheet(categorized, kpis.OVERALL_SHEET)


def _rank_accounts(
    monthly_costs: DataFrame, account_directory: DataFrame, window: ReportWindow
) -> DataFrame:
    pivoted = pivots.account_by_month(monthly_costs, window.months)
    return costs.with_account_names(pivoted, account_directory, prefix="").select(
        "account_id",
        "account_name",
        "rank",
        "total",
        *map(pivots.month_column, window.months),
    )


def _read_bucketed_costs(
    spark: SparkSession, data_dir: str, window: ReportWindow, *by: str
) -> DataFrame:
    monthly_costs = read_monthly_costs(
        spark, data_dir, window, *by, cost="unblended_cost"
    )
    return categories.bucket_services(monthly_costs)


def non_refund_service_buckets(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    top: int = categories.DASHBOARD_TOP,
) -> DataFrame:
    """Categorize monthly account costs as a top non-refund service, a refund line or Other."""
    window = ReportWindow.parse(start, end)
    monthly_costs = read_monthly_costs(
        spark, data_dir, window, "account_id", cost="unblended_cost"
    )
    categorized = categories.bucket_non_refund_services(monthly_costs, top)
    return categorized.select("account_id", "period", "service", "category", "cost")


def account_service_pivot(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Pivot each account's category costs by month, ranked by descending total."""
    window = ReportWindow.parse(start, end)
    categorized = _read_bucketed_costs(spark, data_dir, window, "account_id")
    return pivots.category_by_month(categorized, window.months)


def account_month_pivot(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Pivot account costs by month and rank the accounts by net cost."""
    window = ReportWindow.parse(start, end)
    totals = costs.account_month_totals(read_billing_lines(spark, data_dir, window))
    return _rank_accounts(
        totals, read_table(spark, data_dir, "linked_accounts"), window
    )


def account_top_services(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    top: int = categories.DASHBOARD_TOP,
) -> DataFrame:
    """Build each account's chart data: top categories and the remainder, with offsets and flags."""
    group_columns = ["account_id"]
    categorized = _read_bucketed_costs(
        spark, data_dir, ReportWindow.parse(start, end), *group_columns
    )
    segments = charts.stack_segments(
        categories.dashboard_segments(categorized, group_columns, top), group_columns
    )
    return format_period_as_month(
        charts.flag_significant(segments, group_columns).drop(
            "midpoint", "bar", "label"
        )
    )


def account_stack_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Build the overall chart data: monthly account costs stacked in rank order, with labels."""
    window = ReportWindow.parse(start, end)
    totals = costs.account_month_totals(read_billing_lines(spark, data_dir, window))
    return format_period_as_month(charts.stack_accounts(totals, window.months)).select(
        "account_id",
        "month",
        "rank",
        "cost",
        "bottom",
        "midpoint",
        "above_5",
        "above_10",
        "label",
    )


def account_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Compute each account's total cost, average over months with data, and category count."""
    categorized = _read_bucketed_costs(
        spark, data_dir, ReportWindow.parse(start, end), "account_id"
    )
    metrics = kpis.dashboard_kpis(categorized, ["account_id"])
    return kpis.with_formatted_amounts(
        metrics.select(
            "account_id", "total_cost", "months", "monthly_average", "unique_services"
        )
    )


def account_kpi_sheets(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Build each account's summary sheet as formatted metric and value rows."""
    window = ReportWindow.parse(start, end)
    return _build_account_sheets(
        _read_bucketed_costs(spark, data_dir, window, "account_id")
    )


def org_kpi_sheet(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Build the organization's summary sheet as formatted metric and value rows."""
    window = ReportWindow.parse(start, end)
    return _build_overall_sheet(
        _read_bucketed_costs(spark, data_dir, window, "account_id")
    )


def top_service_shares(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    top: int = 5,
) -> DataFrame:
    """Return the top categories by cost and each one's share of their subtotal."""
    categorized = _read_bucketed_costs(spark, data_dir, ReportWindow.parse(start, end))
    return categories.top_category_shares(categorized, top)
