"""Range partitioning for keyed tables, allowing key lookups without a full scan.

    <table>/[<partition>=<value>/]keys_from=<position>/

Each key maps to a position: an ID or timestamp if available, otherwise its hash. A directory holds
the keys from its start position up to the next directory's. Roughly one key per full file is
sampled by hash to start a new range. Range sizes therefore stay stable as the table grows,
regardless of key distribution or arrival order, and directory names are the only metadata needed.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    lpad,
    pmod,
    right,
    split,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from opstally.runtime import get_shuffle_partitions, write_parquet

ROWS_PER_FILE_CONF = "spark.opstally.rowsPerFile"
RANGE_COLUMN = "keys_from"

_POSITION_DIGITS = 19
_FIRST_RANGE_START = "0" * _POSITION_DIGITS
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

FIRST_RANGE_FOLDER = f"{RANGE_COLUMN}={_FIRST_RANGE_START}"


@dataclass(frozen=True)
class Table:
    """A table definition. New rows replace all rows with the same ``key``, or append if it is empty.

    ``partition`` is a day or month key column. ``position`` is an integer expression over the key
    columns that co-locates rows updated together. ``rows_per_key`` is the estimated row count per
    key. ``subfolder`` is a column that subpartitions each range, and ``spread`` holds salting
    expressions that split a large subpartition across multiple tasks.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    partition: str | None = None
    position: str | None = None
    rows_per_key: int = 1
    subfolder: str | None = None
    spread: tuple[str, ...] = ()

    def typed(self, df: DataFrame) -> DataFrame:
        """Select the table columns present in ``df``, ordered and cast to match the schema."""
        fields = [
            field
            for field in StructType.fromDDL(self.schema)
            if field.name in df.columns
        ]
        return df.to(StructType(fields).toNullable())


def compute_range_boundaries(
    table: Table, keys_df: DataFrame, splitting: bool = True
) -> set[str]:
    """Return the first range of each key's partition and, if ``splitting``, ranges the keys start.

    The former are bounded by the date span, and the latter by the number of files the keys fill.
    """
    if not splitting and not table.partition:
        return {FIRST_RANGE_FOLDER}
    position = lit(0)
    if splitting:
        keys_per_range = max(
            get_rows_per_file(keys_df.sparkSession) // table.rows_per_key, 1
        )
        is_boundary = (
            pmod(xxhash64(lit(RANGE_COLUMN), *table.key), lit(keys_per_range)) == 0
        )
        position = when(is_boundary, _position_column(table)).otherwise(0)
    boundaries = {
        path for (path,) in keys_df.select(_path(table, position)).distinct().collect()
    }
    return boundaries | {
        path[:-_POSITION_DIGITS] + _FIRST_RANGE_START for path in boundaries
    }


def assign_key_range(table: Table, ranges: Iterable[str]) -> Column:
    """Return each row's range path. ``ranges`` must include the first range of its partition."""
    sorted_ranges = sorted(ranges)
    if all(path.endswith(_FIRST_RANGE_START) for path in sorted_ranges):
        return _path(table, lit(0))
    paths = split(lit("\n".join(sorted_ranges)), "\n")
    steps = lit([1 << bit for bit in reversed(range(len(sorted_ranges).bit_length()))])

    def find_containing_range(key_path: Column) -> Column:
        def binary_search_step(index: Column, step: Column) -> Column:
            return when(get(paths, index + step) <= key_path, index + step).otherwise(
                index
            )

        return paths[aggregate(steps, lit(0), binary_search_step)]

    return transform(
        array(_path(table, _position_column(table))), find_containing_range
    )[0]


def get_key_bounds(table: Table, keys_df: DataFrame) -> tuple[str, str] | None:
    """Return the min and max keys formatted as range paths, ignoring keys that contain nulls."""
    path = _path(table, _position_column(table))
    min_path, max_path = keys_df.dropna().agg(F.min(path), F.max(path)).first()
    return (min_path, max_path) if min_path else None


def find_overlapping_ranges(
    ranges: Iterable[str], min_path: str, max_path: str
) -> list[str]:
    """Return the ranges that overlap the inclusive bounds from ``get_key_bounds``."""
    sorted_ranges = sorted(ranges)
    return sorted_ranges[
        max(bisect_right(sorted_ranges, min_path) - 1, 0) : bisect_right(
            sorted_ranges, max_path
        )
    ]


def write_range_partitioned(
    table: Table, df: DataFrame, ranges: Iterable[str], output_dir: str
) -> None:
    """Append rows to their key ranges under ``output_dir``, in sorted files of bounded size."""
    partition_cols = [
        name for name in (table.partition, RANGE_COLUMN, table.subfolder) if name
    ]
    with_range_df = df.withColumn(
        RANGE_COLUMN, right(assign_key_range(table, ranges), lit(_POSITION_DIGITS))
    )
    if table.subfolder:
        # File open cost dominates here, so prevent Spark from coalescing small partitions.
        num_partitions = get_shuffle_partitions(df.sparkSession)
        repartitioned_df = with_range_df.repartition(
            num_partitions, *partition_cols, *map(expr, table.spread)
        )
    else:
        repartitioned_df = with_range_df.hint("rebalance", *partition_cols)
    sorted_df = repartitioned_df.sortWithinPartitions(
        *partition_cols, _position_column(table)
    )
    max_records = str(get_rows_per_file(df.sparkSession))
    write_parquet(
        sorted_df,
        output_dir,
        partition_cols,
        append=True,
        maxRecordsPerFile=max_records,
    )


def write_empty_table(table: Table, df: DataFrame, output_dir: str) -> None:
    """Write a zero-row file so that readers can infer the schema of an empty table."""
    if not table.partition and not table.subfolder:
        write_parquet(df.limit(0), f"{output_dir}/{FIRST_RANGE_FOLDER}")


def get_rows_per_file(spark: SparkSession) -> int:
    """Return the maximum number of rows per file in a keyed table."""
    return int(spark.conf.get(ROWS_PER_FILE_CONF, "1000000"))


def _position_column(table: Table) -> Column:
    position = expr(table.position) if table.position else xxhash64(*table.key)
    return coalesce(position, lit(0)).bitwiseAND(2**63 - 1)


def _path(table: Table, position: Column) -> Column:
    """Build a range path, zero-padding the position so that paths sort in key order."""
    parts = [
        lit(f"{RANGE_COLUMN}="),
        lpad(position.cast("string"), _POSITION_DIGITS, "0"),
    ]
    if table.partition:
        partition_value = coalesce(
            col(table.partition).cast("string"), lit(_NULL_PARTITION)
        )
        parts = [lit(f"{table.partition}="), partition_value, lit("/"), *parts]
    return concat(*parts)
