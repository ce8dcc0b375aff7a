"""Ranks and running totals over groups of any size.

A window function processes each group in a single task. These operators instead split the rows
into balanced range partitions (slices), compute within each slice, and add an offset for the
preceding slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from opstally.functions.basics import ColumnOrName, non_foldable_key
from opstally.runtime import materialize

SLICE_COLUMN = "_slice"


def with_range_slice(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition by ``order`` and add the partition ID as ``SLICE_COLUMN``.

    Spark samples the range boundaries, so the result is materialized to keep them consistent
    across downstream reads.
    """
    sliced = df.repartitionByRange(*order).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )
    return materialize(sliced, "slices")


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a cumulative sum per group for each of ``totals``, including the current row."""
    sliced = with_range_slice(df.withColumns(dict(totals)), [*by, *order])
    combined = sliced.withColumn("_is_row", lit(True))
    if len(sliced.inputFiles()) > 1:
        offsets = _compute_slice_offsets(sliced, by, list(totals)).withColumn(
            "_is_row", lit(False)
        )
        combined = combined.unionByName(offsets, allowMissingColumns=True)
    running_window = (
        Window.partitionBy(*by, SLICE_COLUMN)
        .orderBy("_is_row", *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    summed = combined.withColumns(
        {name: F.sum(name).over(running_window) for name in totals}
    )
    return summed.filter("_is_row").drop("_is_row", SLICE_COLUMN)


def _compute_slice_offsets(
    sliced: DataFrame, by: Sequence[str], sum_cols: list[str]
) -> DataFrame:
    """Sum the subtotals of all preceding slices for each slice after a group's first."""
    keys = [*by, "_group"]
    preceding_slices = (
        Window.partitionBy(keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sliced.groupBy(*by, SLICE_COLUMN)
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
        .withColumn("_group", non_foldable_key(0))
        .withColumns({name: F.sum(name).over(preceding_slices) for name in sum_cols})
        .dropna(how="all", subset=sum_cols)
        .drop("_group")
    )


def with_rank(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``rank``, a 1-based row number within each group. ``order`` must not produce ties."""
    return with_running_totals(df, by, order, {"rank": lit(1)})
