"""Detect days on which a service's cost deviates from its trend and weekly seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    percentile,
    sequence,
    unix_date,
    when,
)

from opstally.runtime import materialize, get_shuffle_partitions

MIN_HISTORY_DAYS = 28
BASELINE_DAYS = 42
MIN_LEVEL_SHIFT_DAYS = 7

# The median and the upper quartile of a normal distribution's absolute deviations, in sigmas.
_MEDIAN_DEVIATION = 0.6745
_UPPER_QUARTILE_DEVIATION = 1.1503
_MIN_SIGMA = 0.01
_SERIES_KEYS = ["service", "is_scored"]


def score_days(
    line_items: DataFrame, threshold: float = 5.0, as_of: date | None = None
) -> DataFrame:
    """Return an anomaly score per service and day, from its first billed day through ``as_of``.

    ``expected_cost`` is the median of the same weekday over the previous six weeks, extrapolated
    by their median week-over-week change; the first six weeks serve as their own baseline. Spikes
    therefore do not distort the baseline, and a stop or level shift is flagged for about three
    weeks before the baseline adapts. ``score`` is the residual in robust standard deviations. Line
    items are aggregated first, so a task holds one row per service and day at any input volume.

    ``as_of`` defaults to the last day of regular billing. Billed days after it, or long before
    regular billing began, are most likely data entry errors. Their rows are kept with a null score.
    """
    aggregated = line_items.groupBy("service", "usage_date").agg(
        F.sum("amortized_cost").alias("cost")
    )
    daily_costs = materialize(aggregated, "daily-costs")
    first_day, last_day = _regular_billing_bounds(daily_costs)
    last_day = lit(as_of) if as_of else last_day
    daily_costs = daily_costs.withColumn(
        "is_scored", col("usage_date").between(first_day, last_day)
    )
    series_window = Window.partitionBy(_SERIES_KEYS)
    weekly_changes = (
        "array_compact(transform(costs, (cost, at) -> cost - get(costs, at - 7)))"
    )
    same_weekday_costs = """filter(transform(costs, (cost, at) -> cost + (place - at) / 7 * change),
                             (cost, at) -> at % 7 = place % 7)"""
    fitted = (
        _build_daily_series(daily_costs, last_day)
        .withColumn(
            "day_no", datediff("usage_date", F.min("usage_date").over(series_window))
        )
        .withColumn("costs", _baseline_values(col("cost").cast("double")))
        .withColumn("place", least("day_no", lit(BASELINE_DAYS)))
        .withColumn("change", explode(array(_array_median(weekly_changes))))
        .withColumn(
            "expected_cost", when(col("is_scored"), _array_median(same_weekday_costs))
        )
        # Exclude zero-cost days, or every normal charge of a rarely used service would be flagged.
        .withColumn(
            "miss", expr("if(cost != 0, abs(double(cost) - expected_cost), NULL)")
        )
        .withColumn(
            "misses", array_remove(_baseline_values(expr("coalesce(miss, -1)")), -1.0)
        )
    )
    sigma = greatest(
        _array_median("misses") / _MEDIAN_DEVIATION,
        percentile("miss", 0.75).over(series_window) / _UPPER_QUARTILE_DEVIATION,
        lit(_MIN_SIGMA),
    )
    scored = fitted.withColumn("score", expr("double(cost) - expected_cost") / sigma)
    is_outlier = (F.abs("score") > threshold) & (
        count("*").over(series_window) >= MIN_HISTORY_DAYS
    )
    is_anomaly = (col("is_scored") & is_outlier).alias("is_anomaly")
    return scored.select(
        "service", "usage_date", "cost", "expected_cost", "score", is_anomaly
    )


def detect_incidents(scored: DataFrame) -> DataFrame:
    """Group consecutive same-direction anomalies into incidents with a ``kind`` and excess cost.

    An incident shorter than a week is a ``spike``, ``dip``, ``credit`` or, at zero cost, ``gap``.
    A longer one is a ``rise``, ``drop`` or, at zero cost, ``stop``.
    """
    anomalies = scored.filter("is_anomaly").withColumn("above", col("score") > 0)
    row_number = F.row_number().over(
        Window.partitionBy("service", "above").orderBy("usage_date")
    )
    incidents = (
        anomalies.withColumn("run", date_sub("usage_date", row_number))
        .groupBy("service", "above", "run")
        .agg(
            F.min("usage_date").alias("first_day"),
            F.max("usage_date").alias("last_day"),
            count("*").alias("days"),
            F.sum("cost").alias("cost"),
            expr("round(sum(double(cost) - expected_cost), 2) AS excess_cost"),
        )
    )
    kind = f"""CASE WHEN days >= {MIN_LEVEL_SHIFT_DAYS}
                    THEN CASE WHEN cost = 0 THEN 'stop' WHEN above THEN 'rise' ELSE 'drop' END
                    WHEN cost = 0 THEN 'gap' WHEN above THEN 'spike'
                    WHEN cost < 0 THEN 'credit' ELSE 'dip' END AS kind"""
    return incidents.selectExpr(
        "service", "first_day", "last_day", kind, "days", "cost", "excess_cost"
    )


def _regular_billing_bounds(daily_costs: DataFrame) -> list[Column]:
    """Return the first and last billed day, ignoring small, isolated clusters of dates."""
    clusters: list[list[int]] = []
    # Safe to collect: there is at most one row per calendar day.
    for (day,) in sorted(
        daily_costs.select(unix_date("usage_date")).distinct().collect()
    ):
        if not clusters or day - clusters[-1][-1] > BASELINE_DAYS:
            clusters.append([])
        clusters[-1].append(day)
    min_size = min(max(map(len, clusters), default=0), MIN_HISTORY_DAYS)
    days = [
        day for cluster in clusters if len(cluster) >= min_size for day in cluster
    ] or [0]
    return [date_from_unix_date(lit(day)) for day in (days[0], days[-1])]


def _build_daily_series(daily_costs: DataFrame, last_day: Column) -> DataFrame:
    """Return daily costs per service, zero-filling missing days after its first billed day."""
    next_billed_day = lead("billed_on").over(
        Window.partitionBy(_SERIES_KEYS).orderBy("billed_on")
    )
    fill_until = when(col("is_scored"), coalesce(date_sub("billed_next", 1), last_day))
    return (
        # The explode multiplies rows, so fix the partition count to stop AQE coalescing by size.
        daily_costs.repartition(
            get_shuffle_partitions(daily_costs.sparkSession), "service"
        )
        .withColumnRenamed("usage_date", "billed_on")
        .withColumn("billed_next", next_billed_day)
        .withColumn("quiet_until", coalesce(fill_until, "billed_on"))
        .withColumn("usage_date", explode(sequence("billed_on", "quiet_until")))
        .selectExpr(
            *_SERIES_KEYS, "usage_date", "if(usage_date = billed_on, cost, 0) AS cost"
        )
    )


def _baseline_values(value: Column) -> Column:
    """Collect non-null values from the preceding weeks, falling back to the series' first weeks."""
    series_window = Window.partitionBy(_SERIES_KEYS).orderBy("usage_date")
    # In the first weeks the frame is clipped to the series start, so the slice includes later days.
    frame = series_window.rowsBetween(-BASELINE_DAYS, BASELINE_DAYS - 1)
    return F.slice(collect_list(value).over(frame), 1, BASELINE_DAYS)


def _array_median(array_expr: str) -> Column:
    """Return the median of an array, or 0 if it is empty."""
    median_expr = (
        "(get(sorted, size(sorted) DIV 2) + get(sorted, (size(sorted) - 1) DIV 2)) / 2"
    )
    sorted_expr = f"array(sort_array({array_expr}))"
    return expr(f"coalesce(transform({sorted_expr}, sorted -> {median_expr})[0], 0)")
