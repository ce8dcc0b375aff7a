"""Stacked bar chart data: segment offsets and labels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    explode,
    expr,
    first,
    lit,
    when,
)

from opstally.functions import money
from opstally.functions.dates import format_short_month
from opstally.operators.categories import REFUNDS_CATEGORY, REPORT_TOP, report_segments
from opstally.operators.costs import net_totals
from opstally.operators.joins import skew_join
from opstally.operators.ordering import with_rank, with_running_totals
from opstally.operators.pivots import cost_by_period, month_column, pivot_by_month

# Report chart segments are labelled only if their cost exceeds this amount.
LABEL_THRESHOLD = 50


def stack_segments(segments: DataFrame, by: Sequence[str]) -> DataFrame:
    """Stack a small number of ranked categories per group and month.

    Every category appears in every month of its group, with missing costs filled with 0.
    Adds ``bottom``, the sum of the segments below, and ``midpoint``.
    """
    months = collect_set("period").over(Window.partitionBy(*by))
    filled = (
        segments.withColumn("months", months)
        .groupBy(*by, "category", "rank")
        .agg(
            expr("map_from_entries(collect_list(struct(period, cost))) AS costs"),
            first("months").alias("months"),
        )
        .withColumn("period", explode("months"))
        .selectExpr(
            *by, "period", "category", "rank", "coalesce(costs[period], 0) AS cost"
        )
    )
    preceding_window = (
        Window.partitionBy(*by, "period")
        .orderBy("rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bottom = coalesce(F.sum("cost").over(preceding_window), lit(0))
    return _with_midpoint(filled.withColumn("bottom", bottom))


def stack_accounts(costs: DataFrame, months: Sequence[date]) -> DataFrame:
    """Stack all accounts by descending total cost in each month that has data.

    There are too many accounts for a window partitioned by month. Pivoting months into columns
    lets a single distributed running total compute the rank and the offsets for every month.
    """
    month_cols = [month_column(month) for month in months]
    pivoted = with_running_totals(
        pivot_by_month(costs, ["account_id"], months, fill=False),
        by=[],
        order=[desc("total"), "account_id"],
        totals={
            "rank": lit(1),
            **{f"top_{c}": expr(f"coalesce({c}, 0)") for c in month_cols},
        },
    )
    month_totals = pivoted.agg(array(*map(F.sum, month_cols))).scalar()
    month_structs = ", ".join(
        f"struct(DATE '{month}' AS period, coalesce({name}, 0) AS cost, top_{name} AS top,"
        f" month_totals[{i}] AS month_total)"
        for i, (month, name) in enumerate(zip(months, month_cols))
    )
    segments = (
        pivoted.withColumn("month_totals", month_totals)
        .selectExpr(
            "account_id",
            "rank",
            "array_max(month_totals) AS tallest",
            f"inline(array({month_structs}))",
        )
        .filter("month_total IS NOT NULL")
        .withColumn("bottom", money.subtract("top", "cost"))
    )
    return _flag_shares(_with_midpoint(segments)).drop("top", "month_total")


def stack_accounts_within(
    costs: DataFrame, by: Sequence[str], account_cols: Sequence[str]
) -> DataFrame:
    """Like ``stack_accounts``, but build one chart per ``by`` group, each with its own periods.

    ``account_cols`` lists the account columns, id first. ``bar`` is the period's total.
    Ranks and running totals are range-partitioned, so a chart can have any number of accounts.
    """
    period_totals = (
        costs.groupBy(*by, "period")
        .agg(F.sum("cost").alias("bar"))
        .groupBy(*by)
        .agg(expr("collect_list((period, bar)) AS bars"), F.max("bar").alias("tallest"))
    )
    ranked = with_rank(
        cost_by_period(costs, [*by, *account_cols]),
        by,
        [desc("total"), account_cols[0]],
    )
    segments = (
        skew_join(ranked, period_totals, by, spread=["rank"], how="inner")
        .selectExpr(*by, *account_cols, "rank", "costs", "tallest", "inline(bars)")
        .withColumn("cost", expr("coalesce(costs[period], 0)"))
        .drop("costs")
    )
    stacked = with_running_totals(
        segments, [*by, "period"], ["rank"], {"top": col("cost")}
    )
    with_offsets = stacked.withColumn("bottom", money.subtract("top", "cost")).drop(
        "top"
    )
    return _flag_shares(_with_midpoint(with_offsets))


def build_report_chart(
    costs: DataFrame, by: Sequence[str], n: int = REPORT_TOP
) -> DataFrame:
    """Build the report chart rows, with their ``label``, for each group and month with charges.

    A row's ``kind`` is ``segment`` for the stacked charges of the top services and the rest,
    ``refund`` for the bar below the axis, and ``total`` for the net cost above the stack.
    """
    formatted_cost = money.dollars_and_cents("cost")
    segments = flag_labelled(stack_segments(report_segments(costs, by, n), by)).select(
        *by,
        "period",
        lit("segment").alias("kind"),
        "category",
        "rank",
        "cost",
        "bottom",
        when(col("labelled"), formatted_cost).alias("label"),
    )
    is_refund = col("kind") == "refund"
    label = when(is_refund, money.format_signed_dollars("cost")).when(
        col("charges") > 0, concat(lit("Total: "), formatted_cost)
    )
    summary_rows = (
        net_totals(costs.withColumnRenamed("cost", "amortized_cost"), by)
        .selectExpr(
            "*",
            f"""stack(2, 'refund', '{REFUNDS_CATEGORY}', refunds, 'total', 'Total', net_cost)
                AS (kind, category, cost)""",
        )
        .filter(~is_refund | (col("cost") < 0))
        .select(*by, "period", "kind", "category", "cost", label.alias("label"))
    )
    return segments.unionByName(summary_rows, allowMissingColumns=True)


def with_bar_labels(segments: DataFrame) -> DataFrame:
    """Add ``month_label`` (shown below each bar) and ``bar_label`` (the total shown above it)."""
    return segments.withColumns(
        {
            "month_label": format_short_month("period"),
            "bar_label": money.whole_dollars("bar"),
        }
    )


def flag_labelled(segments: DataFrame, threshold: int = LABEL_THRESHOLD) -> DataFrame:
    """Add ``labelled``: whether the segment's cost exceeds ``threshold``."""
    return segments.withColumn("labelled", col("cost") > threshold)


def flag_significant(segments: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the monthly total ``bar`` and flag segments above 5% and 10% of the group's tallest bar.

    The flags are ``above_5`` and ``above_10``. Segments above 5% also get a ``label``.
    """
    with_totals = segments.withColumn(
        "bar", F.sum("cost").over(Window.partitionBy(*by, "period"))
    )
    max_total = F.max("bar").over(Window.partitionBy(*by))
    return _flag_shares(with_totals.withColumn("tallest", max_total))


def _flag_shares(segments: DataFrame) -> DataFrame:
    is_above_5_pct = money.multiply_amount("cost", 20) > col("tallest")
    flags = {
        "above_5": is_above_5_pct,
        "above_10": money.multiply_amount("cost", 10) > col("tallest"),
        "label": when(is_above_5_pct, money.whole_dollars("cost")),
    }
    return segments.withColumns(flags).drop("tallest")


def _with_midpoint(segments: DataFrame) -> DataFrame:
    doubled_midpoint = money.add(money.multiply_amount("bottom", 2), "cost")
    return segments.withColumn("midpoint", doubled_midpoint.cast("double") / 2)
