"""Batch processing of report requests, each with its own date range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    concat_ws,
    date_from_unix_date,
    expr,
    lag,
    lit,
    nvl2,
    translate,
    unix_date,
    when,
)

from opstally.functions import dates, money
from opstally.functions.basics import default_if_empty
from opstally.operators.costs import ORGANIZATION_SCOPE, usage_period
from opstally.operators.joins import skew_join
from opstally.periods import DEFAULT_MONTHS, MAX_RECOMMENDED_MONTHS
from opstally.runtime import materialize

_WINDOW_KEYS = ["scope", "start_date", "end_date"]


def clean_date_ranges(requests: DataFrame) -> DataFrame:
    """Parse report request dates, apply defaults, and add ``scope`` and ``status`` columns.

    The status is the first match among ``bad_start``, ``bad_end``, ``bad_order`` and ``ok``.
    """
    request_date = dates.utc_date("requested_at")

    def parse_date_or_default(field: str, default: Column) -> Column:
        return nvl2(
            f"report.{field}", dates.typed_date(f"report.{field}"), default
        ).alias(field)

    parsed = requests.select(
        "request_id",
        default_if_empty("report.account_id", ORGANIZATION_SCOPE).alias("scope"),
        parse_date_or_default("start_date", add_months(request_date, -DEFAULT_MONTHS)),
        parse_date_or_default("end_date", request_date),
    )
    return parsed.selectExpr(
        "*",
        """CASE WHEN start_date IS NULL THEN 'bad_start'
                WHEN end_date IS NULL THEN 'bad_end'
                WHEN start_date >= end_date THEN 'bad_order'
                ELSE 'ok' END AS status""",
    )


def with_span(date_ranges: DataFrame) -> DataFrame:
    """Add ``whole_months``, ``too_long`` and ``display_end``, null unless the status is ``ok``."""
    is_valid = expr("status = 'ok'")
    months = when(is_valid, dates.whole_months("start_date", "end_date"))
    return date_ranges.withColumns(
        {
            "whole_months": months,
            "too_long": months > MAX_RECOMMENDED_MONTHS,
            "display_end": when(is_valid, dates.filing_day("end_date")),
        }
    )


def answer_report_requests(date_ranges: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return total cost, service count, monthly average and output folder per valid date range.

    Requests are never joined directly to line items. The ledger is pre-aggregated once by scope
    and month, and each distinct date range reads one summary row per month it covers.
    """
    summaries = materialize(
        _build_monthly_summaries(filter_to_requested_dates(ledger, date_ranges)),
        "monthly-digests",
    )
    metrics = _compute_window_metrics(
        date_ranges.select(_WINDOW_KEYS).distinct(), summaries
    )
    total_cost = expr("coalesce(total_cost, 0)")
    monthly_average = total_cost.cast("double") / dates.calendar_months(
        "start_date", "end_date"
    )
    month_path = translate(dates.month_label(dates.filing_day("end_date")), "-", "/")
    return skew_join(date_ranges, metrics, _WINDOW_KEYS, spread=["request_id"]).select(
        "request_id",
        *_WINDOW_KEYS,
        total_cost.alias("total_cost"),
        expr("coalesce(service_count, 0) AS service_count"),
        monthly_average.alias("average_monthly_cost"),
        concat_ws("/", "scope", month_path).alias("folder"),
    )


def filter_to_requested_dates(ledger: DataFrame, date_ranges: DataFrame) -> DataFrame:
    """Filter the ledger to [earliest start, latest end), using literals for predicate pushdown."""
    bounds = date_ranges.agg(
        unix_date(F.min("start_date")), unix_date(F.max("end_date"))
    ).first()
    start, end = (date_from_unix_date(lit(day).cast("int")) for day in bounds)
    return ledger.filter((col("usage_date") >= start) & (col("usage_date") < end))


def _build_monthly_summaries(ledger: DataFrame) -> DataFrame:
    """Aggregate the ledger by scope and month into daily ``costs`` and per-service ``uses``.

    Each ``uses`` entry holds a bitmask of the days a service was billed and its last billed date
    before this month. A date range counts a service only in the month with no previous use inside
    the range, which turns a distinct count into a sum over months.
    """
    daily_costs = ledger.groupBy("account_id", "service", "usage_date").agg(
        F.sum("amortized_cost").alias("amortized_cost")
    )
    # Aggregate at both grains in a single pass: each row has either a service or a day.
    stacked = daily_costs.select(
        "*",
        usage_period(),
        expr(
            f"explode(array_distinct(array(account_id, '{ORGANIZATION_SCOPE}'))) AS scope"
        ),
    ).selectExpr(
        "scope",
        "period",
        "usage_date",
        "stack(2, service, NULL, NULL, NULL, usage_date, amortized_cost) AS (service, day, cost)",
    )
    aggregated = stacked.groupBy("scope", "period", "service", "day").agg(
        F.sum("cost").alias("cost"),
        expr("bit_or(shiftleft(1L, datediff(usage_date, period))) AS days"),
        F.max("usage_date").alias("last_use"),
    )
    previous_use = lag("last_use").over(
        Window.partitionBy("scope", "service").orderBy("period")
    )
    return (
        aggregated.withColumn("previous_use", previous_use)
        .groupBy("scope", "period")
        .agg(
            expr(
                "collect_list(struct(day, cost)) FILTER (WHERE day IS NOT NULL) AS costs"
            ),
            expr(
                "collect_list(struct(days, previous_use)) FILTER (WHERE day IS NULL) AS uses"
            ),
        )
    )


def _compute_window_metrics(windows: DataFrame, summaries: DataFrame) -> DataFrame:
    salt_cols = ["start_date", "end_date"]
    billed_months = summaries.groupBy("scope").agg(
        collect_list("period").alias("periods")
    )
    window_months = skew_join(
        windows, billed_months, ["scope"], spread=salt_cols
    ).selectExpr(
        *_WINDOW_KEYS,
        "explode(filter(periods, p -> p < end_date AND last_day(p) >= start_date)) AS period",
    )
    day_bitmask = """shiftleft(1L, least(datediff(end_date, period), 31))
                     - shiftleft(1L, greatest(datediff(start_date, period), 0))"""
    first_uses = """filter(uses, one -> (one.days & window_days) != 0
                                        AND (one.previous_use >= start_date) IS NOT TRUE)"""
    window_costs = (
        "filter(costs, one -> one.day >= start_date AND one.day < end_date).cost"
    )
    return (
        skew_join(window_months, summaries, ["scope", "period"], spread=salt_cols)
        .withColumn("window_days", expr(day_bitmask))
        .groupBy(_WINDOW_KEYS)
        .agg(
            F.sum(money.sum_amount_array(expr(window_costs))).alias("total_cost"),
            expr(f"sum(size({first_uses})) AS service_count"),
        )
    )
