"""Pivot tables of monthly costs.

Month columns come from the report window, which avoids an extra pass to find the pivot values.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, array_remove, desc, expr, row_number

from opstally.operators.categories import (
    REPORT_REMAINDER,
    REPORT_TOP,
    filter_charges,
    top_services,
)
from opstally.operators.ordering import with_rank


def month_column(month: date) -> str:
    return f"m_{month.year:04d}_{month.month:02d}"


def cost_by_period(monthly_costs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``total`` and a sparse period-to-cost map, ``costs``, for each key.

    Use this instead of a pivot when there is no report window to determine the month columns.
    """
    period_totals = monthly_costs.groupBy(*keys, "period").agg(
        F.sum("cost").alias("cost")
    )
    return period_totals.groupBy(*keys).agg(
        F.sum("cost").alias("total"),
        expr("map_from_entries(sort_array(collect_list((period, cost)))) AS costs"),
    )


def with_month_titles(pivoted: DataFrame, months: Sequence[date]) -> DataFrame:
    """Rename the month columns for display, like ``November 2024``."""
    return pivoted.withColumnsRenamed(
        {month_column(month): f"{month:%B %Y}" for month in months}
    )


def pivot_by_month(
    monthly_costs: DataFrame, keys: Sequence[str], months: Sequence[date], fill: bool
) -> DataFrame:
    """Pivot ``cost`` into one column per month, plus a ``total``, for each key.

    Months with no data are 0 if ``fill`` is true and null otherwise.
    """

    def month_cost(month: date) -> Column:
        cost_sql = f"sum(cost) FILTER (WHERE period = DATE '{month}')"
        return expr(
            f"{f'coalesce({cost_sql}, 0)' if fill else cost_sql} AS {month_column(month)}"
        )

    return monthly_costs.groupBy(*keys).agg(
        F.sum("cost").alias("total"), *map(month_cost, months)
    )


def service_by_month(
    monthly_costs: DataFrame, months: Sequence[date], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Pivot each service's amortized cost by month, with nulls for unbilled months."""
    amortized = monthly_costs.withColumnRenamed("amortized_cost", "cost")
    return pivot_by_month(amortized, [*group_cols, "service"], months, fill=False).drop(
        "total"
    )


def category_by_month(category_costs: DataFrame, months: Sequence[date]) -> DataFrame:
    """Pivot category costs by month and rank each account's categories by total."""
    keys = ["account_id", "category"]
    pivoted = pivot_by_month(
        category_costs.repartition("account_id"), keys, months, fill=True
    )
    rank_window = Window.partitionBy("account_id").orderBy(desc("total"), "category")
    rank = row_number().over(rank_window).alias("rank")
    return pivoted.select(*keys, rank, "total", *map(month_column, months))


def account_by_month(monthly_costs: DataFrame, months: Sequence[date]) -> DataFrame:
    """Pivot account costs by month and rank the accounts by total."""
    pivoted = pivot_by_month(monthly_costs, ["account_id"], months, fill=True)
    return with_rank(pivoted, [], [desc("total"), "account_id"])


def month_by_category(monthly_costs: DataFrame, top_n: int = REPORT_TOP) -> DataFrame:
    """Pivot each month's charges into columns ``cost_1`` to ``cost_<top_n>`` and ``others``.

    ``legend`` lists the service for each numbered column, so the schema does not depend on the
    data. Columns with no legend entry are null.
    """
    charges = filter_charges(monthly_costs)
    legend = array_remove(top_services(charges, top_n), REPORT_REMAINDER)
    ranked = charges.withColumn("legend", legend).selectExpr(
        "period", "legend", "array_position(legend, service) AS place", "cost"
    )

    def rank_cost_sql(rank: int) -> str:
        return f"coalesce(sum(cost) FILTER (WHERE place = {rank}), 0)"

    cost_cols = [
        expr(f"if(size(legend) >= {rank}, {rank_cost_sql(rank)}, NULL) AS cost_{rank}")
        for rank in range(1, top_n + 1)
    ]
    pivoted = ranked.groupBy("period", "legend").agg(
        *cost_cols, expr(f"{rank_cost_sql(0)} AS others")
    )
    return pivoted.withColumn("legend", array_join("legend", "|"))
