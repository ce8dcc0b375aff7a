"""Cost reconciliation and variance analysis across aggregation levels, months and projects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    expr,
    isnotnull,
    isnull,
    last_day,
    lit,
    row_number,
    when,
)

from opstally.functions import dates, money
from opstally.functions.basics import ColumnOrName
from opstally.operators.costs import usage_period
from opstally.periods import ReportWindow


def compute_netting_gap(line_items: DataFrame) -> DataFrame:
    """Compare refunds at line item, account and organization level, per month and service."""
    account_totals = line_items.groupBy(usage_period(), "service", "account_id").agg(
        F.sum("amortized_cost").alias("cost"),
        F.sum(money.refund_amount("amortized_cost")).alias("line_credits"),
    )
    service_totals = account_totals.groupBy("period", "service").agg(
        F.sum("line_credits").alias("line_credits"),
        F.sum(money.refund_amount("cost")).alias("account_refunds"),
        expr("count_if(cost < 0) AS refunded_accounts"),
        money.refund_amount(F.sum("cost")).alias("org_refund"),
    )
    return service_totals.withColumn(
        "hidden_refunds", money.subtract("account_refunds", "org_refund")
    )


def find_restatements(line_items: DataFrame, issue_delay_days: int = 1) -> DataFrame:
    """Return reported, late and final costs for account-months with late-arriving line items.

    A line item is late if it was delivered after the month's report was issued.
    """
    issued_at = dates.utc_midnight(
        date_add(last_day("usage_date"), 1 + issue_delay_days)
    )
    is_late = col("delivered_at") > issued_at
    account_months = line_items.groupBy("account_id", usage_period()).agg(
        money.sum_where(is_late, "amortized_cost").alias("late_cost"),
        count_if(is_late).alias("late_lines"),
        F.sum("amortized_cost").alias("final_cost"),
        F.max("delivered_at").alias("settled_at"),
    )
    reported_cost = money.subtract("final_cost", "late_cost").alias("reported_cost")
    return account_months.filter("late_lines > 0").select(
        "account_id",
        "period",
        reported_cost,
        "late_cost",
        "late_lines",
        "final_cost",
        "settled_at",
    )


def find_largest_changes(
    monthly_costs: DataFrame, window: ReportWindow, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` services by absolute month-over-month change, per account and month.

    Each row is emitted for its own month and the next, so services that start or stop are included.
    """
    stacked = monthly_costs.repartition("account_id").selectExpr(
        "account_id",
        "service",
        """stack(2, period, amortized_cost, NULL, add_months(period, 1), NULL, amortized_cost)
           AS (period, cost, previous_cost)""",
    )
    changes = (
        stacked.filter(
            f"period > DATE '{window.start}' AND period < DATE '{window.end}'"
        )
        .groupBy("account_id", "period", "service")
        .agg(
            expr("coalesce(sum(cost), 0) AS cost"),
            expr("coalesce(sum(previous_cost), 0) AS previous_cost"),
        )
        .withColumn("cost_change", money.subtract("cost", "previous_cost"))
        .filter("cost_change != 0")
    )
    rank_window = Window.partitionBy("account_id", "period").orderBy(
        F.abs("cost_change").desc(), "service"
    )
    rank = row_number().over(rank_window).alias("rank")
    return changes.select(
        "account_id", "period", rank, "service", "cost", "previous_cost", "cost_change"
    ).filter(col("rank") <= top_n)


def compute_change_drivers(line_items: DataFrame, window: ReportWindow) -> DataFrame:
    """Decompose each account's month-over-month ``cost_change`` into five effects.

    A service is active in a month if its total usage quantity is positive. For services active in
    both months, ``usage_effect`` is the change in quantity at the previous month's unit rate, and
    ``rate_effect`` is the remaining change in metered cost. ``started_effect`` and
    ``stopped_effect`` cover services active in only one of the months. ``other_effect`` is the
    residual, including fees and credits, so the five effects sum exactly to ``cost_change``.
    """
    monthly_costs = line_items.groupBy("account_id", "service", usage_period()).agg(
        F.sum("amortized_cost").alias("total"),
        F.sum("usage_quantity").alias("quantity"),
        money.sum_where(isnotnull("usage_quantity"), "amortized_cost").alias("metered"),
    )
    measures_sql = "struct(total, quantity, if(quantity > 0, metered, NULL) AS used)"
    stacked = monthly_costs.repartition("account_id").selectExpr(
        "account_id",
        "service",
        f"""stack(2, period, {measures_sql}, NULL, add_months(period, 1), NULL, {measures_sql})
            AS (period, now, past)""",
    )
    month_pairs = (
        stacked.filter(
            f"period > DATE '{window.start}' AND period < DATE '{window.end}'"
        )
        .groupBy("account_id", "period", "service")
        .agg(F.max("now").alias("now"), F.max("past").alias("past"))
    )
    quantity_change = money.subtract("now.quantity", "past.quantity")
    active_in_both = isnotnull("now.used") & isnotnull("past.used")
    usage_effect = when(
        active_in_both, money.prorate("past.used", quantity_change, "past.quantity")
    )

    def sum_or_zero(amount: ColumnOrName) -> Column:
        return coalesce(F.sum(amount), lit(0))

    cost_change = money.subtract(sum_or_zero("now.total"), sum_or_zero("past.total"))
    metered_change = money.subtract(sum_or_zero("now.used"), sum_or_zero("past.used"))
    effects = {
        "cost_change": cost_change,
        "usage_effect": sum_or_zero("usage"),
        "rate_effect": sum_or_zero(
            money.subtract(money.subtract("now.used", "past.used"), "usage")
        ),
        "started_effect": money.sum_where(isnull("past.used"), "now.used"),
        "stopped_effect": -money.sum_where(isnull("now.used"), "past.used"),
        "other_effect": money.subtract(cost_change, metered_change),
    }
    grouped = month_pairs.withColumn("usage", usage_effect).groupBy(
        "account_id", "period"
    )
    return grouped.agg(*[effect.alias(name) for name, effect in effects.items()])


def allocate_to_projects(
    line_items: DataFrame, instance_projects: DataFrame
) -> DataFrame:
    """Allocate monthly cost to each billed instance's project, reporting unallocated cost too.

    Line items are aggregated per resource before the join, which also collapses the many rows
    with a null resource ID.
    """
    resource_costs = line_items.groupBy(
        usage_period(), col("resource_id").alias("instance_id")
    ).agg(F.sum("amortized_cost").alias("cost"), count("*").alias("lines"))
    project_lookup = instance_projects.selectExpr(
        "instance_id",
        "project",
        "if(project IS NULL, 'untagged', 'tagged') AS allocation",
    )
    return (
        resource_costs.join(project_lookup, "instance_id", "left")
        .fillna({"allocation": "no_instance", "project": ""})
        .groupBy("period", "allocation", "project")
        .agg(F.sum("cost").alias("amortized_cost"), F.sum("lines").alias("line_count"))
    )
