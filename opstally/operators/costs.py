"""Monthly cost aggregates and totals derived from billing line items.

``monthly_costs`` scans the ledger once. Each output row holds a ``period`` (the first day of the
month), a ``service`` and the summed measures. An account has at most one row per month and service
regardless of its number of line items, so later steps can safely partition by account.
Amounts are classified as charges or refunds after aggregation, never per line item.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    expr,
    isnotnull,
    lit,
    trunc,
)

from opstally.functions import money
from opstally.operators.joins import skew_join
from opstally.operators.ordering import with_rank
from opstally.periods import ReportWindow

ORGANIZATION_SCOPE = "organization_summary"
MEASURES = ("amortized_cost", "unblended_cost", "usage_quantity")


def filter_by_window(ledger: DataFrame, window: ReportWindow) -> DataFrame:
    """Filter line items to the report window, pruning ``usage_month`` partitions if present."""
    if "usage_month" in ledger.columns:
        ledger = ledger.filter(
            col("usage_month").isin([f"{m:%Y-%m}" for m in window.months])
        )
    return ledger.filter(
        f"usage_date >= DATE '{window.start}' AND usage_date < DATE '{window.end}'"
    )


def filter_by_account(df: DataFrame, account_id: str | None) -> DataFrame:
    """Filter to one account, or return all rows if no ``account_id`` is given."""
    return df.filter(col("account_id") == account_id) if account_id else df


def usage_period() -> Column:
    return trunc("usage_date", "month").alias("period")


def monthly_costs(
    ledger: DataFrame, window: ReportWindow, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the report window's line items by month, service and ``by``."""
    return (
        filter_by_window(ledger, window)
        .groupBy(*by, usage_period(), "service")
        .agg(*_sum_measures())
    )


def roll_up(costs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up costs to a coarser grain, such as the organization, without rescanning the ledger."""
    return costs.groupBy(*by, "period", "service").agg(*_sum_measures())


def _sum_measures() -> list[Column]:
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in MEASURES]


def account_month_totals(line_items: DataFrame) -> DataFrame:
    """Return the net unblended ``cost`` per account and month."""
    return line_items.groupBy("account_id", usage_period()).agg(
        F.sum("unblended_cost").alias("cost")
    )


def union_scopes(account_costs: DataFrame) -> DataFrame:
    """Union per-account costs with their organization rollup, distinguished by ``scope``."""
    organization_costs = roll_up(account_costs).withColumn(
        "scope", lit(ORGANIZATION_SCOPE)
    )
    return account_costs.withColumnRenamed("account_id", "scope").unionByName(
        organization_costs
    )


def with_refund(costs: DataFrame) -> DataFrame:
    """Add ``refund``, the absolute value of a negative amortized cost. The cost keeps its sign."""
    return costs.withColumn("refund", money.refund_amount("amortized_cost"))


def with_period_bounds(costs: DataFrame, window: ReportWindow) -> DataFrame:
    """Add ``start_date`` and the exclusive ``end_date`` of each period, clipped to the window."""
    return costs.selectExpr(
        "*",
        f"greatest(period, DATE '{window.start}') AS start_date",
        f"least(add_months(period, 1), DATE '{window.end}') AS end_date",
    )


def with_account_names(
    df: DataFrame,
    directory: DataFrame,
    prefix: str = "Account ",
    spread: Sequence[str] = (),
) -> DataFrame:
    """Add ``account_name`` (default: ``prefix`` plus the id) and ``listed`` (found in directory).

    Pass ``spread`` columns to use a skew join on unaggregated data, where one account may have
    many rows.
    """
    account_names = directory.groupBy("account_id").agg(
        F.max("account_name").alias("account_name"), lit(True).alias("listed")
    )
    if spread:
        joined = skew_join(df, account_names, ["account_id"], spread=spread)
    else:
        joined = df.join(account_names, "account_id", "left")
    fallback = concat(lit(prefix), "account_id")
    return joined.withColumns(
        {
            "account_name": coalesce("account_name", fallback),
            "listed": isnotnull("listed"),
        }
    )


def is_refund_service(case_sensitive: bool = False) -> Column:
    """Check whether ``service`` starts with ``Refund``, ignoring case by default."""
    return col("service").rlike(r"\ARefund" if case_sensitive else r"(?i)\Arefund")


def net_totals(
    costs: DataFrame, by: Sequence[str] = (), keep_refund_only: bool = False
) -> DataFrame:
    """Return amortized charges, refunds and net cost per month.

    Refund-only months have no bar in a chart, so they are dropped unless ``keep_refund_only``.
    """
    totals = costs.groupBy(*by, "period").agg(
        money.sum_charges("amortized_cost").alias("charges"),
        money.sum_credits("amortized_cost").alias("refunds"),
        F.sum("amortized_cost").alias("net_cost"),
        expr("bool_or(amortized_cost >= 0) AS charged"),
    )
    return (totals if keep_refund_only else totals.filter("charged")).drop("charged")


def service_totals(costs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return totals per service, identifying refunds both by sign and by service name."""
    totals = costs.groupBy(*by, "service").agg(
        money.sum_charges("amortized_cost").alias("charges"),
        money.sum_credits("amortized_cost").alias("credits"),
        F.sum("unblended_cost").alias("net_unblended"),
        is_refund_service().alias("refund_any_case"),
        is_refund_service(case_sensitive=True).alias("refund_exact"),
    )
    return totals.selectExpr(
        "*", "if(refund_exact, NULL, net_unblended) AS non_refund_unblended"
    )


def ranked_service_summary(costs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank services by amortized cost and append a ``TOTAL`` row flagged with ``is_total``."""
    amount_cols = ("amortized_cost", "refund", "unblended_cost")
    sum_exprs = [F.sum(name).alias(name) for name in amount_cols]
    services = with_refund(costs).groupBy(*by, "service").agg(*sum_exprs)
    ranked = with_rank(services, by, [desc("amortized_cost"), "service"])
    total = ranked.groupBy(
        *by, lit("TOTAL").alias("service"), lit(True).alias("is_total")
    ).agg(expr("count(*) + 1 AS rank"), *sum_exprs)
    return (
        ranked.withColumn("is_total", lit(False))
        .unionByName(total)
        .selectExpr(*by, "int(rank) AS rank", "service", "is_total", *amount_cols)
    )
