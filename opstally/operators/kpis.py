"""Cost KPIs and the metric/value sheets that display them.

Reports average over the window's calendar months. The dashboard averages over the months that
have line items.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    struct,
)

from opstally.functions import money
from opstally.periods import ReportWindow

# Each sheet maps metric titles to their source columns, in display order.
REPORT_SHEET = {
    "Total Cost": "total_text",
    "Average Monthly Cost": "average_text",
    "Total Services": "service_count",
}
ACCOUNT_SHEET = {
    "Total Cost": "total_text",
    "Monthly Average": "average_text",
    "Unique Services": "unique_services",
}
OVERALL_SHEET = {
    "Total Cost": "total_text",
    "Monthly Average": "average_text",
    "Number of Accounts": "accounts",
    "Unique Services": "unique_services",
}


def report_kpis(
    monthly_costs: DataFrame, window: ReportWindow, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the total amortized cost, average per calendar month and service count."""
    service_costs = monthly_costs.groupBy(*group_cols, "service").agg(
        F.sum("amortized_cost").alias("cost")
    )
    return service_costs.groupBy(*group_cols).agg(
        F.sum("cost").alias("total_cost"),
        lit(window.calendar_months).alias("months"),
        expr(f"double(sum(cost)) / {window.calendar_months} AS average_monthly_cost"),
        count("*").alias("service_count"),
    )


def dashboard_kpis(
    category_costs: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the total cost, average per observed month, and category and account counts."""
    kpis = category_costs.groupBy(*group_cols).agg(
        expr("coalesce(sum(cost), 0) AS total_cost"),
        count_distinct("period").alias("months"),
        count_distinct("category").alias("unique_services"),
        count_distinct("account_id").alias("accounts"),
    )
    return kpis.selectExpr(
        "*", "double(total_cost) / greatest(months, 1) AS monthly_average"
    )


def with_formatted_amounts(kpis: DataFrame) -> DataFrame:
    """Add ``total_text`` and ``average_text``, both rounded from the exact amounts."""
    average = money.rounded_ratio("total_cost", expr("greatest(months, 1)"), 2)
    return kpis.withColumns(
        {
            "total_text": money.dollars_and_cents("total_cost"),
            "average_text": money.dollars_and_cents(average),
        }
    )


def build_kpi_sheet(
    kpis: DataFrame, metrics: Mapping[str, str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot each KPI row into rows of ``metric``, ``position`` and ``value``."""
    metric_structs = [
        struct(
            lit(title).alias("metric"),
            lit(position).alias("position"),
            expr(f"string({col_name}) AS value"),
        )
        for position, (title, col_name) in enumerate(metrics.items(), start=1)
    ]
    return with_formatted_amounts(kpis).select(
        *group_cols, inline(array(*metric_structs))
    )


def build_dashboard_sheet(
    category_costs: DataFrame,
    metrics: Mapping[str, str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Build a metric/value sheet of the dashboard KPIs for each group."""
    return build_kpi_sheet(
        dashboard_kpis(category_costs, group_cols), metrics, group_cols
    )
