"""Cost reports, written under the year and month in which the report window ends.

    organization_summary/<year>/<month>/<start>_to_<end>/<table>/
    accounts/<year>/<month>/<start>_to_<end>/<table>/account=<id>/

A rerun overwrites only its own window, and a single-account run does not affect other accounts.
Each report is replaced as a whole, so no stale chart remains after its details are overwritten.
With ``csv``, each table is also written as CSV for use in spreadsheets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from opstally.functions.basics import non_foldable_key, folder_name
from opstally.operators import categories, charts, costs, kpis, pivots
from opstally.operators.costs import MEASURES, ORGANIZATION_SCOPE
from opstally.periods import DEFAULT_END, DEFAULT_START, ReportWindow
from opstally.plans.costs.inputs import (
    read_monthly_costs,
    materialize_monthly_costs,
    format_period_as_month,
)
from opstally.runtime import materialize
from opstally.sinks.tables import (
    ACCOUNT_PARTITION_COLUMN,
    repartition_by_account,
    to_single_partition,
    save_tables,
)
from opstally.sources.tables import read_table

DEFAULT_ACCOUNT = "004817263550"
CHART_TABLES = ("chart", "headline")

Tables = dict[str, DataFrame]

_AMOUNT_COLUMNS = (*MEASURES, "refund")
_CHART_SORT_COLUMNS = ("month", "kind", "rank")


def org_cost_report(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    output: str | None = None,
    csv: bool = False,
) -> DataFrame:
    """Write the organization's service details, service summary and monthly breakdown.

    Returns the details as written.
    """
    window = ReportWindow.parse(start, end)
    tables = build_organization_tables(
        materialize(read_monthly_costs(spark, data_dir, window), "cells"), window
    )
    return _save_reports(tables, {}, ["service_details"], window, output, csv)[0]


def account_cost_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    output: str | None = None,
    csv: bool = False,
) -> DataFrame:
    """Write and return the cost details for every account with billing lines in the window."""
    window = ReportWindow.parse(start, end)
    monthly_costs = read_monthly_costs(spark, data_dir, window, "account_id")
    details = build_account_details(
        monthly_costs, read_table(spark, data_dir, "linked_accounts"), window
    )
    return _save_reports({}, {"details": details}, ["details"], window, output, csv)[0]


def full_cost_report(
    spark: SparkSession,
    data_dir: str,
    *,
    account_id: str | None = None,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    output: str | None = None,
    csv: bool = False,
) -> DataFrame:
    """Write reports for the organization and one account, or all accounts if no ID is given.

    Returns the union of the written detail tables, identified by ``scope``.
    """
    window = ReportWindow.parse(start, end)
    org_costs, account_costs = materialize_monthly_costs(
        spark, data_dir, window, account_id
    )
    details = build_account_details(
        account_costs, read_table(spark, data_dir, "linked_accounts"), window
    )
    org_tables = build_organization_tables(org_costs, window)
    names_to_return = ["service_details", "details"]
    org_details, account_details = _save_reports(
        org_tables,
        {"details": details},
        names_to_return,
        window,
        output,
        csv,
        account_id,
    )
    scoped_account_details = account_details.selectExpr(
        "account_id AS scope",
        "start_date AS period",
        "service",
        "account_name",
        *_AMOUNT_COLUMNS,
    )
    scoped_org_details = org_details.select(
        lit(ORGANIZATION_SCOPE).alias("scope"), "month", "service", *_AMOUNT_COLUMNS
    )
    return format_period_as_month(scoped_account_details).unionByName(
        scoped_org_details, allowMissingColumns=True
    )


def single_account_cost_report(
    spark: SparkSession,
    data_dir: str,
    *,
    account_id: str | None = DEFAULT_ACCOUNT,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    output: str | None = None,
    csv: bool = False,
) -> DataFrame:
    """Write reports for the given account and the organization."""
    return full_cost_report(
        spark,
        data_dir,
        account_id=account_id,
        start=start,
        end=end,
        output=output,
        csv=csv,
    )


def charted_cost_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    account_id: str | None = None,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    output: str | None = None,
    csv: bool = False,
) -> DataFrame:
    """Write each report with its labelled chart data, chart title and KPIs.

    All tables come from one ledger scan, so they stay consistent even while new lines arrive.
    Returns the union of the written chart tables, identified by ``scope``.
    """
    window = ReportWindow.parse(start, end)
    account_directory = read_table(spark, data_dir, "linked_accounts")
    org_costs, account_costs = materialize_monthly_costs(
        spark, data_dir, window, account_id
    )
    tables = build_tables_with_charts(
        org_costs, account_costs, account_directory, window
    )
    org_chart, account_charts = _save_reports(
        *tables, ["chart"], window, output, csv, account_id
    )
    return org_chart.union(account_charts)


def build_tables_with_charts(
    org_costs: DataFrame,
    account_costs: DataFrame,
    account_directory: DataFrame,
    window: ReportWindow,
) -> tuple[Tables, Tables]:
    """Build organization and account tables, including charts and headlines, from monthly costs."""
    # Reduce the organization to its top services first, so its single chart has only a few rows.
    breakdown = categories.monthly_breakdown(
        org_costs.withColumnRenamed("amortized_cost", "cost")
    )
    scope = non_foldable_key(ORGANIZATION_SCOPE).alias("scope")
    chart = charts.build_report_chart(
        breakdown.select(scope, "period", col("category").alias("service"), "cost"),
        ["scope"],
        categories.REPORT_TOP + 1,
    )
    metrics = kpis.report_kpis(org_costs.select("*", scope), window, ["scope"])
    org_tables = build_organization_tables(org_costs, window) | {
        "chart": to_single_partition(
            format_period_as_month(chart), *_CHART_SORT_COLUMNS
        ),
        "headline": to_single_partition(
            _build_headline(metrics, "scope", "'Organization'", window), "position"
        ),
    }

    chart = charts.build_report_chart(
        account_costs.withColumnRenamed("amortized_cost", "cost"), ["account_id"]
    )
    metrics = costs.with_account_names(
        kpis.report_kpis(account_costs, window, ["account_id"]), account_directory
    )
    headline = _build_headline(metrics, "account_id", "account_name", window)
    account_tables = {
        "details": build_account_details(account_costs, account_directory, window),
        "chart": repartition_by_account(
            format_period_as_month(chart), *_CHART_SORT_COLUMNS
        ),
        "headline": repartition_by_account(headline, "position"),
    }
    return org_tables, account_tables


def build_organization_tables(monthly_costs: DataFrame, window: ReportWindow) -> Tables:
    """Build the three organization report tables from monthly costs."""
    details = format_period_as_month(
        costs.with_refund(costs.with_period_bounds(monthly_costs, window))
    ).select("month", "service", "start_date", "end_date", *_AMOUNT_COLUMNS)
    return {
        "service_details": to_single_partition(details, "month", "service"),
        "service_summary": to_single_partition(
            costs.ranked_service_summary(monthly_costs), "rank"
        ),
        "monthly_breakdown": to_single_partition(
            pivots.service_by_month(monthly_costs, window.months), "service"
        ),
    }


def build_account_details(
    monthly_costs: DataFrame, account_directory: DataFrame, window: ReportWindow
) -> DataFrame:
    """Build each account's detail table from its monthly costs."""
    costs_with_names = costs.with_account_names(monthly_costs, account_directory)
    details = costs.with_refund(
        costs.with_period_bounds(costs_with_names, window)
    ).selectExpr(
        "account_id",
        "start_date",
        "service",
        "account_name",
        "end_date",
        *_AMOUNT_COLUMNS,
        f"'{window.filing_day:%Y}' AS report_year",
        f"'{window.filing_day:%m}' AS report_month",
        f"'{window.label}' AS report_window",
    )
    return repartition_by_account(details, "start_date", "service")


def _build_headline(
    metrics: DataFrame, key: str, name: str, window: ReportWindow
) -> DataFrame:
    title_expr = f"{name} || ' ({window.start} to {window.filing_day})' AS title"
    return kpis.build_kpi_sheet(
        metrics.selectExpr("*", title_expr), kpis.REPORT_SHEET, [key, "title"]
    )


def _save_reports(
    organization: Tables,
    account_tables: Tables,
    returned: list[str],
    window: ReportWindow,
    output: str | None,
    csv: bool,
    account_id: str | None = None,
) -> list[DataFrame]:
    """Write all tables and read back those named in ``returned``, organization tables first."""
    org_folder = f"{ORGANIZATION_SCOPE}/{window.filing_folder}/{window.label}"
    accounts_folder = f"accounts/{window.filing_folder}/{window.label}"
    tables_by_path = {f"{org_folder}/{name}": df for name, df in organization.items()}
    paths_to_replace = [org_folder] if organization else []
    if account_id:
        single_row = next(iter(account_tables.values())).sparkSession.range(1)
        partition_folder = f"{ACCOUNT_PARTITION_COLUMN}={single_row.select(folder_name(lit(account_id))).first()[0]}"
        for name, df in account_tables.items():
            tables_by_path[f"{accounts_folder}/{name}/{partition_folder}"] = df.drop(
                ACCOUNT_PARTITION_COLUMN
            )
        stale_tables = [name for name in CHART_TABLES if name not in account_tables]
        for name in [*stale_tables, *[f"{name}.csv" for name in stale_tables]]:
            paths_to_replace.append(f"{accounts_folder}/{name}/{partition_folder}")
    elif account_tables:
        tables_by_path |= {
            f"{accounts_folder}/{name}": df for name, df in account_tables.items()
        }
        paths_to_replace.append(accounts_folder)
    paths_to_return = [
        path
        for name, path in zip([*organization, *account_tables], tables_by_path)
        if name in returned
    ]
    return save_tables(output, tables_by_path, csv, paths_to_replace, paths_to_return)
