"""Plain Parquet event tables, partitioned by the UTC date of ``ts``."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, unix_micros, xxhash64
from pyspark.sql.types import StructType

from opstally.functions.dates import utc_date
from opstally.runtime import write_parquet
from opstally.sinks.small_files import find_files_to_compact
from opstally.sinks.tables import read_table_paths, replacing
from opstally.sources.tables import empty_table
from opstally.storage import Location

# The last microsecond of the year 9999.
MAX_TIMESTAMP_MICROS = 253_402_300_799_999_999

_DAY_COLUMN = "day"
_EPOCH = date(1970, 1, 1)
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR
_MAX_PUSHDOWN_RANGES = 32


class TimeRange(NamedTuple):
    """An inclusive time range in microseconds since the Unix epoch."""

    first: int
    last: int


def compute_time_ranges(
    df: DataFrame, start_col: str = "ts", end_col: str = "ts"
) -> list[TimeRange]:
    """Return sorted, disjoint time ranges covering ``start_col`` to ``end_col`` for every row.

    There is at most one range per hour, so the result is bounded by the time span of the data.
    """
    start = unix_micros(start_col)
    end = unix_micros(end_col)
    hourly_bounds_df = df.groupBy(floor(start / _MICROS_PER_HOUR)).agg(
        F.min(start), F.max(end)
    )
    ranges: list[TimeRange] = []
    for _, low, high in sorted(hourly_bounds_df.dropna().collect()):
        if ranges and low <= ranges[-1].last:
            low = ranges[-1].first
            high = max(high, ranges.pop().last)
        ranges.append(TimeRange(low, high))
    return ranges


@dataclass(frozen=True)
class DailyTable:
    """A date-partitioned table at ``<root>/<name>``. Only required partitions are listed or read.

    Each day is subpartitioned by ``subfolders``. Files are sorted by ``ts``, so time filters can
    skip files, row groups and pages. An ``append_only`` table is never compacted.
    """

    spark: SparkSession
    root: str
    name: str
    schema: str
    subfolders: tuple[str, ...] = ()
    append_only: bool = False

    def days(self) -> list[date]:
        """Return the dates of the existing partitions."""
        return _list_partition_dates(Location(self.spark, self._folder))

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the events for the given days, or for all days by default."""
        selected_days = (
            self.days() if days is None else set(days).intersection(self.days())
        )
        if not selected_days:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self._folder)
        return reader.parquet(
            *[f"{self._folder}/{_DAY_COLUMN}={day}" for day in selected_days]
        ).drop(_DAY_COLUMN)

    def during(self, ranges: Sequence[TimeRange]) -> DataFrame:
        """Read the events in sorted, disjoint ``ranges``. May include events between the ranges."""

        def overlaps_any_range(day: date) -> bool:
            day_start = (day - _EPOCH).days * _MICROS_PER_DAY
            index = bisect_left(
                ranges, day_start, key=lambda time_range: time_range.last
            )
            return (
                index < len(ranges)
                and ranges[index].first < day_start + _MICROS_PER_DAY
            )

        predicates = [
            f"ts >= timestamp_micros({start}) AND ts <= timestamp_micros({end})"
            for start, end in _coalesce_time_ranges(ranges)
        ]
        return self.read(filter(overlaps_any_range, self.days())).filter(
            " OR ".join(predicates) or "false"
        )

    def unseen(self, events_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Deduplicate events by key and return those not already in the table.

        Duplicates share the same ``ts``, so only the time ranges of the incoming events are
        scanned, no matter how late a duplicate arrives.
        """
        key_cols = list(key_cols)
        deduped_df = events_df.dropDuplicates(key_cols)
        if not self.days():
            return deduped_df
        existing_df = self.during(compute_time_ranges(events_df)).join(
            deduped_df, key_cols, "left_semi"
        )
        return deduped_df.join(existing_df, key_cols, "left_anti")

    def add(self, events_df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append the ``unseen`` events. Idempotent, so an interrupted run is safe to retry.

        Existing files are never rewritten, so consumers watching for new files see each event once.
        """
        self.write(self.unseen(events_df, key_cols), self._folder)

    def write(self, events_df: DataFrame, output_dir: str) -> None:
        """Append events to ``output_dir`` with this table's partitioning, minimizing file count."""
        partition_cols = [_DAY_COLUMN, *self.subfolders]
        rebalanced_df = events_df.withColumn(_DAY_COLUMN, utc_date("ts")).hint(
            "rebalance", *partition_cols
        )
        write_parquet(
            rebalanced_df.sortWithinPartitions(*partition_cols, "ts"),
            output_dir,
            partition_cols,
            append=True,
        )

    def merge_small_files(self, output_dir: str) -> list[str]:
        """Compact the table's small files into ``output_dir``, for the days just written there.

        Return the source files, which must be removed when the new files are committed.
        """
        if self.append_only:
            return []
        existing_df = self.read(_list_partition_dates(Location(self.spark, output_dir)))
        if small_files := find_files_to_compact(existing_df, 2 + len(self.subfolders)):
            schema = StructType.fromDDL(self.schema)
            self.write(
                read_table_paths(self.spark, self._folder, small_files, schema).drop(
                    _DAY_COLUMN
                ),
                output_dir,
            )
        return small_files

    def mirror(self, events_df: DataFrame) -> None:
        """Sync the table to match ``events_df``, overwriting only the partitions that differ."""
        days = self.days()
        if days:
            checksum_diff = _compute_daily_checksums(
                events_df
            ) ^ _compute_daily_checksums(self.read().select(events_df.columns))
            days = sorted({day for day, *_ in checksum_diff})
            events_df = events_df.filter(
                utc_date("ts").cast("string").isin(list(map(str, days)))
            )
            target_dirs = [f"{self.name}/{_DAY_COLUMN}={day}" for day in days]
        else:
            target_dirs = [self.name]
        with replacing(self.spark, self.root, target_dirs) as staging_dir:
            write_parquet(
                events_df.withColumn(_DAY_COLUMN, utc_date("ts")),
                f"{staging_dir}/{self.name}",
                [_DAY_COLUMN],
            )

    @property
    def _folder(self) -> str:
        return f"{self.root}/{self.name}"


def _list_partition_dates(table_dir: Location) -> list[date]:
    return [
        date.fromisoformat(name[-10:])
        for name in table_dir.children()
        if name.startswith(_DAY_COLUMN)
    ]


def _coalesce_time_ranges(ranges: Sequence[TimeRange]) -> list[TimeRange]:
    """Merge ranges across all but the widest gaps to limit the size of the pushdown filter."""
    gap_indices = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1].last - ranges[i].first
    )
    split_indices = [0, *sorted(gap_indices[: _MAX_PUSHDOWN_RANGES - 1]), len(ranges)]
    return [
        TimeRange(ranges[start].first, ranges[end - 1].last)
        for start, end in pairwise(split_indices)
        if ranges
    ]


def _compute_daily_checksums(events_df: DataFrame) -> set[tuple]:
    checksum = F.sum(xxhash64(*events_df.columns).cast("decimal(28,0)"))
    return set(
        map(
            tuple, events_df.groupBy(utc_date("ts")).agg(count("*"), checksum).collect()
        )
    )
