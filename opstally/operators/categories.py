"""Bucket services into top-N categories for charts.

Inputs are monthly aggregates with the amount in a ``cost`` column. Services are ranked over the
whole reporting window rather than per month, and ties are broken by name in code point order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc,
    expr,
    least,
    lit,
    posexplode,
    row_number,
    when,
)

from opstally.functions import money
from opstally.operators.costs import is_refund_service
from opstally.operators.joins import skew_join

# Cost reports show nine services and "Others"; the dashboard shows eight and "Other".
REPORT_TOP, REPORT_REMAINDER = 9, "Others"
DASHBOARD_TOP, DASHBOARD_REMAINDER = 8, "Other"
REFUNDS_CATEGORY = "Refunds/Credits"


def _top_n_by_cost(
    df: DataFrame, name_col: str, n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's ``n`` highest-cost ``name_col`` values as a sorted ``top`` array."""
    totals = df.groupBy(*by, name_col).agg(F.sum("cost").alias("cost"))
    sort_cols = [desc("cost"), name_col]
    if by:
        rank = row_number().over(Window.partitionBy(*by).orderBy(*sort_cols))
        top_n = totals.withColumn("place", rank).filter(col("place") <= n)
    else:
        top_n = totals.orderBy(*sort_cols).limit(n)
    return top_n.groupBy(*by).agg(
        expr(
            f"sort_array(collect_list(struct(-cost AS sort_key, {name_col}, cost))) AS top"
        )
    )


def top_services(monthly_costs: DataFrame, n: int) -> Column:
    """Return the top ``n`` service names, by descending cost, as a scalar subquery."""
    return _top_n_by_cost(monthly_costs, "service", n).select("top.service").scalar()


def filter_charges(monthly_costs: DataFrame) -> DataFrame:
    """Keep rows with a non-negative cost."""
    return monthly_costs.filter("cost >= 0")


def monthly_breakdown(monthly_costs: DataFrame, n: int = REPORT_TOP) -> DataFrame:
    """Return monthly totals for each top service, the remaining services, and refunds."""
    category = f"""CASE WHEN cost < 0 THEN '{REFUNDS_CATEGORY}'
                        WHEN array_contains(top, service) THEN service
                        ELSE '{REPORT_REMAINDER}' END AS category"""
    return (
        monthly_costs.withColumn("top", top_services(filter_charges(monthly_costs), n))
        .selectExpr(
            "period", "if(cost < 0, 'refund', 'charge') AS kind", category, "cost"
        )
        .groupBy("period", "kind", "category")
        .agg(F.sum("cost").alias("cost"))
    )


def bucket_services(
    monthly_costs: DataFrame, n: int = DASHBOARD_TOP, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``category``: the service name for top-``n`` and refund services, otherwise ``Other``.

    Rows are labelled, not aggregated. If ``by`` is given, services are ranked within each group.
    """
    if by:
        top_by_group = _top_n_by_cost(monthly_costs, "service", n, by).selectExpr(
            *by, "top.service AS top"
        )
        with_top = skew_join(
            monthly_costs, top_by_group, by, spread=monthly_costs.columns
        )
    else:
        with_top = monthly_costs.withColumn("top", top_services(monthly_costs, n))
    return _with_dashboard_category(with_top, is_refund_service())


def bucket_services_eagerly(
    monthly_costs: DataFrame, n: int = DASHBOARD_TOP
) -> DataFrame:
    """Like ``bucket_services``, but collect the top ``n`` once to avoid recomputing it downstream."""
    (top_names,) = (
        _top_n_by_cost(monthly_costs, "service", n).select("top.service").first()
    )
    top = lit(top_names).cast("array<string>")
    return _with_dashboard_category(
        monthly_costs.withColumn("top", top), is_refund_service()
    )


def bucket_non_refund_services(
    monthly_costs: DataFrame, n: int = DASHBOARD_TOP
) -> DataFrame:
    """Like ``bucket_services``, but do not rank names starting with ``Refund`` (case-sensitive)."""
    is_refund = is_refund_service(case_sensitive=True)
    # Null out the cost instead of filtering by name: Spark would push that filter down, causing a
    # second scan of the ledger.
    candidates = monthly_costs.withColumn("cost", when(~is_refund, col("cost")))
    return _with_dashboard_category(
        monthly_costs.withColumn("top", top_services(candidates, n)), is_refund
    )


def _with_dashboard_category(monthly_costs: DataFrame, is_exempt: Column) -> DataFrame:
    has_own_category = expr("array_contains(top, service)") | is_exempt
    category = when(has_own_category, col("service")).otherwise(DASHBOARD_REMAINDER)
    return monthly_costs.withColumn("category", category).drop("top")


def _with_cost_rank(
    df: DataFrame, by: Sequence[str], name_col: str, *leading_sort_cols: Column
) -> DataFrame:
    """Add ``rank``: the dense rank of ``name_col`` within its group, by descending total cost."""
    total = F.sum("cost").over(Window.partitionBy(*by, name_col))
    rank_window = Window.partitionBy(*by).orderBy(
        *leading_sort_cols, desc("total"), name_col
    )
    return df.withColumn("total", total).withColumn(
        "rank", dense_rank().over(rank_window)
    )


def report_segments(
    monthly_costs: DataFrame, by: Sequence[str], n: int = REPORT_TOP
) -> DataFrame:
    """Return monthly charges for each group's top services, with the rest ranked last as ``Others``."""
    services = _with_cost_rank(
        filter_charges(monthly_costs).repartition(*by), by, "service"
    )
    category = when(col("rank") <= n, col("service")).otherwise(REPORT_REMAINDER)
    category_costs = services.groupBy(*by, "period", category.alias("category")).agg(
        F.sum("cost").alias("cost")
    )
    ranked = _with_cost_rank(
        category_costs, by, "category", col("category") == REPORT_REMAINDER
    )
    return ranked.drop("total")


def dashboard_segments(
    bucketed: DataFrame, by: Sequence[str], n: int = DASHBOARD_TOP
) -> DataFrame:
    """Return monthly costs for each group's top categories, with the rest rolled into ``Other``."""
    total_cost = F.sum("cost").alias("cost")
    category_costs = (
        bucketed.repartition(*by).groupBy(*by, "period", "category").agg(total_cost)
    )
    category = when(col("rank") <= n, col("category")).otherwise(DASHBOARD_REMAINDER)
    best_rank = F.min(least("rank", lit(n + 1))).over(
        Window.partitionBy(*by, "category")
    )
    return (
        _with_cost_rank(category_costs, by, "category")
        .withColumn("category", category)
        .withColumn("rank", best_rank)
        .groupBy(*by, "period", "category", "rank")
        .agg(total_cost)
    )


def top_category_shares(
    bucketed: DataFrame, n: int = 5, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's top ``n`` categories with their percentage of the top-``n`` subtotal."""
    top_categories = _top_n_by_cost(bucketed, "category", n, by).select(
        *by,
        posexplode("top").alias("place", "leader"),
        money.sum_amount_array("top.cost").alias("subtotal"),
    )
    share = money.rounded_ratio(
        money.multiply_amount("leader.cost", 100), "subtotal", 1
    )
    return top_categories.select(
        *by,
        "leader.category",
        expr("place + 1 AS rank"),
        expr("leader.cost AS total_cost"),
        share.alias("share_percent"),
    )
