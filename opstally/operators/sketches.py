"""Approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from opstally.functions.dates import month_label
from opstally.functions.money import AMOUNT_TYPE
from opstally.operators.costs import usage_period
from opstally.operators.joins import skew_join
from opstally.runtime import materialize

# 2^13 HyperLogLog registers give a standard error of about 1.2%.
_REGISTER_BITS = 13
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000
# Below this limit, a double's 15 significant digits preserve all ten decimal places of an amount.
_EXACT_DOUBLE_LIMIT = 100_000
# A frequent-items sketch with k counters has a count error of at most this factor * total rows / k.
_COUNT_ERROR_FACTOR = 3.5
_SKETCH_MERGE_TASKS = 256


def estimate_distinct_counts(line_items: DataFrame) -> DataFrame:
    """Estimate distinct resources and accounts per service, by month and for ``all`` months."""

    def build_hll_sketch(col_name: str) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        return hll_sketch_agg(
            when(isnotnull(col_name), xxhash64(col_name)), _REGISTER_BITS
        )

    monthly_sketches = line_items.groupBy("service", usage_period()).agg(
        count("*").alias("line_count"),
        build_hll_sketch("resource_id").alias("resources"),
        build_hll_sketch("account_id").alias("accounts"),
    )
    return (
        monthly_sketches.withColumn(
            "month", explode(array(month_label("period"), lit("all")))
        )
        .groupBy("service", "month")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("resources")).alias("resources"),
            hll_sketch_estimate(hll_union_agg("accounts")).alias("accounts"),
        )
    )


def estimate_line_cost_quantiles(line_items: DataFrame) -> DataFrame:
    """Compute exact min/max and approximate quantiles of amortized cost per service and month.

    Every estimate is an actual line item cost. The sketch stores doubles, so estimates large
    enough to lose precision are resolved against the few line items above the precision limit.
    """
    group_keys = ["service", "period"]
    costs = line_items.select(
        "service", usage_period(), col("amortized_cost").alias("cost")
    )
    cost_as_double = col("cost").cast("double")
    stats = costs.groupBy(group_keys).agg(
        count("*").alias("line_count"),
        F.min("cost").alias("min_cost"),
        F.max("cost").alias("max_cost"),
        percentile_approx(
            cost_as_double, list(_QUANTILES.values()), _RANK_ACCURACY
        ).alias("rough"),
    )
    stats = materialize(stats, "quantile-sketches")
    large_costs = costs.filter(
        (col("cost") >= _EXACT_DOUBLE_LIMIT) | (col("cost") <= -_EXACT_DOUBLE_LIMIT)
    )
    joined = skew_join(
        large_costs.groupBy(*group_keys, "cost").count(),
        stats,
        group_keys,
        spread=["cost"],
    )
    candidates = joined.groupBy(group_keys).agg(
        *map(_candidate_costs, range(len(_QUANTILES)))
    )
    return stats.join(candidates, group_keys, "left").select(
        *stats.drop("rough").columns,
        *[
            _resolve_quantile_cost(i, quantile).alias(name)
            for i, (name, quantile) in enumerate(_QUANTILES.items())
        ],
    )


def _candidate_costs(at: int) -> Column:
    """Collect the costs equal to an estimate as doubles, and count large costs on either side."""
    return expr(f"""struct(
            sort_array(collect_list(if(double(cost) = rough[{at}], (cost, count), NULL))) AS tied,
            sum(if(double(cost) >= rough[{at}], count, 0)) AS not_below,
            sum(if(double(cost) < rough[{at}], count, 0)) AS below) AS near_{at}""")


def _resolve_quantile_cost(at: int, quantile: float) -> Column:
    """Resolve the estimate at index ``at`` to the candidate cost closest to the target rank."""
    count_below = (
        f"if(rough[{at}] < 0, near_{at}.below, line_count - near_{at}.not_below)"
    )
    return expr(f"""coalesce(
            aggregate(
                near_{at}.tied,
                struct({count_below} AS seen, get(near_{at}.tied, 0).cost AS cost),
                (so_far, next) -> if(so_far.seen < {quantile} * line_count,
                    struct(so_far.seen + next.count AS seen, next.cost AS cost), so_far)).cost,
            CAST(rough[{at}] AS {AMOUNT_TYPE}))""")


def find_frequent_values(df: DataFrame, col_name: str, min_share: float) -> DataFrame:
    """Find every value that makes up at least ``min_share`` of the non-null rows.

    Values below half that share are never returned, and the error in ``estimated_rows`` is at most
    ``min_share * total_rows / 4``. Only sketches are shuffled, and they are merged in two stages
    so that no single task receives them all.
    """
    tolerance = min_share / 4
    num_counters = math.ceil(_COUNT_ERROR_FACTOR / tolerance)
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        df.filter(isnotnull(col_name))
        .groupBy(spark_partition_id() % _SKETCH_MERGE_TASKS)
        .agg(
            expr(f"approx_top_k_accumulate({col_name}, {num_counters}) AS sketch"),
            count("*").alias("rows"),
        )
    )
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("rows").alias("total_rows"),
    )
    return merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS ({col_name}, estimated_rows)",
        "total_rows",
    ).filter(f"estimated_rows >= {min_share - tolerance} * total_rows")
