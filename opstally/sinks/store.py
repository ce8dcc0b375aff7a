"""Copy-on-write upserts into plain Parquet tables, for jobs that persist state between runs.

A table is a directory of Parquet files that store each row once, so any reader can use it. An upsert
lists and reads only the affected key ranges. It rewrites only the files containing its keys, plus
any small files that have accumulated in those ranges. All new files are staged before any is
committed, and replaced files are archived under ``_replaced``.
"""

from __future__ import annotations

import functools
import posixpath
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from opstally.operators.joins import semi_join, anti_join
from opstally.runtime import (
    materialize,
    run_together,
    new_scratch_path,
    scratch_scope,
    write_parquet,
)
from opstally.sinks import key_ranges
from opstally.sinks.daily import DailyTable
from opstally.sinks.key_ranges import FIRST_RANGE_FOLDER, RANGE_COLUMN, Table
from opstally.sinks.small_files import find_files_to_compact, relative_file_path
from opstally.sinks.tables import (
    REPLACED_DIR,
    generate_run_id,
    read_table_paths,
    staging_folder,
)
from opstally.sources.tables import empty_table
from opstally.storage import Location, map_concurrently

# A staging directory is renamed to this once all of its files are written.
_READY_DIR = "_ready"
# Write conflict marker: the staged rows were computed from tables that have since changed.
_SUPERSEDED_DIR = "_overtaken"

_Move = tuple[Location, Location]


class TableStore:
    """A collection of tables under ``folder``, which defaults to a new scratch directory.

    Only one run may open a store at a time. Opening it completes any interrupted commit, so the
    run never sees a partially applied upsert.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_scratch_path(spark, "store")
        )
        self._root = Location(spark, self.folder)
        if (self._root / _READY_DIR).exists():
            self._move_into_place()

    def holds(self, table: Table) -> bool:
        """Return whether the table exists in this store."""
        return (self._root / table.name).exists()

    def read(self, table: Table, keys: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally semi-joined with ``keys`` on their shared columns.

        ``keys`` must include the columns used by the table's partition and position.
        """
        if not self.holds(table):
            return self._scan(table, [])
        if keys is None:
            return self._scan(table, [""])
        keys = table.typed(keys)
        if not table.key:
            return semi_join(self._scan(table, [""]), keys)
        first_ranges = key_ranges.compute_range_boundaries(table, keys, splitting=False)
        existing_ranges = self._ranges_beside(table, first_ranges)
        return semi_join(
            self._scan(table, _find_ranges_for_keys(table, keys, existing_ranges)), keys
        )

    def read_between(self, table: Table, bounds_df: DataFrame) -> DataFrame:
        """Read all key ranges overlapping the interval from the min to the max key in ``bounds_df``.

        ``bounds_df`` must include the columns used by the partition and position, and the position
        must be order-preserving. No other ranges are read and no other partitions are listed.
        """
        bounds = key_ranges.get_key_bounds(table, table.typed(bounds_df))
        if not bounds:
            return self._scan(table, [])
        first_ranges = [FIRST_RANGE_FOLDER]
        if table.partition:
            min_partition, max_partition = map(posixpath.dirname, bounds)
            partitions = _list_partition_folders(
                self._root / table.name, table.partition
            )
            first_ranges = [
                f"{name}/{FIRST_RANGE_FOLDER}"
                for name in partitions
                if min_partition <= name <= max_partition
            ]
        existing_ranges = self._ranges_beside(table, first_ranges)
        return self._scan(
            table, key_ranges.find_overlapping_ranges(existing_ranges, *bounds)
        )

    def upsert(
        self,
        changes: Mapping[Table | DailyTable, DataFrame],
        keys: Mapping[Table, DataFrame] | None = None,
    ) -> None:
        """Upsert rows into multiple tables. If any write fails, no table is modified.

        ``keys`` optionally maps a table to the full set of keys to replace; keys with no new row
        are deleted. Rows for a ``DailyTable`` in this store are appended.
        """
        with staging_folder(self.spark, self.folder) as staging_dir:
            stage_table = functools.partial(self._stage, staging_dir, keys or {})
            run_together(
                self.spark,
                [functools.partial(stage_table, *change) for change in changes.items()],
            )
            staging_location = Location(self.spark, staging_dir)
            if (staging_location / _SUPERSEDED_DIR).exists():
                raise RuntimeError(
                    f"Another run wrote to {self.folder}; run this one again"
                )
            staging_location.move_to(self._root / _READY_DIR)
        self._move_into_place()

    def _scan(self, table: Table, paths: Collection[str]) -> DataFrame:
        if not paths:
            return empty_table(self.spark, table.schema)
        schema = StructType.fromDDL(table.schema)
        table_dir = f"{self.folder}/{table.name}"
        return read_table_paths(self.spark, table_dir, sorted(paths), schema).select(
            schema.names
        )

    def _ranges_beside(self, table: Table, ranges: Iterable[str]) -> set[str]:
        """List all existing ranges in the partitions that contain ``ranges``."""
        table_dir = self._root / table.name
        if not table.partition:
            return set(_list_partition_folders(table_dir, RANGE_COLUMN))
        partitions = set(map(posixpath.dirname, ranges)) & set(
            _list_partition_folders(table_dir, table.partition)
        )
        return {
            f"{partition}/{name}"
            for partition in partitions
            for name in _list_partition_folders(table_dir / partition, RANGE_COLUMN)
        }

    def _stage(
        self,
        staging_dir: str,
        keys: Mapping[Table, DataFrame],
        table: Table | DailyTable,
        df: DataFrame,
    ) -> None:
        """Stage a table's files under ``new``, with markers for replaced files under ``outdated``."""
        output_dir = f"{staging_dir}/{table.name}/new"
        outdated_files = []
        if isinstance(table, DailyTable):
            table.write(df, output_dir)
            outdated_files = table.merge_small_files(output_dir)
        elif not table.key:
            write_parquet(table.typed(df), output_dir)
        else:
            with scratch_scope():
                df = table.typed(
                    df if table in keys else materialize(df, "changed-rows")
                )
                replaced_keys_df = table.typed(keys.get(table, df).select(*table.key))
                outdated_files = self._write_replacements(
                    table, df, replaced_keys_df, output_dir
                )
        marker_dir = Location(self.spark, f"{staging_dir}/{table.name}/outdated")
        map_concurrently(
            lambda path: (marker_dir / path.replace("/", ",")).create_empty_file(),
            outdated_files,
        )

    def _write_replacements(
        self, table: Table, df: DataFrame, keys: DataFrame, folder: str
    ) -> list[str]:
        """Write the new rows and the unchanged rows of outdated files, and return those files."""
        boundaries = key_ranges.compute_range_boundaries(table, keys)
        existing_ranges = self._ranges_beside(table, boundaries)
        ranges = boundaries | existing_ranges
        outdated_files = []
        if affected_ranges := _find_ranges_for_keys(table, keys, existing_ranges):
            depth = 2 + bool(table.partition) + bool(table.subfolder)
            scan_df = self._scan(table, affected_ranges)
            existing_keys_df = scan_df.select(
                *table.key, relative_file_path(depth).alias("_path")
            )
            stale_df = semi_join(existing_keys_df, keys)
            if boundaries - existing_ranges:
                is_in_assigned_range = col("_path").startswith(
                    key_ranges.assign_key_range(table, ranges)
                )
                stale_df = stale_df.union(
                    existing_keys_df.filter(~is_in_assigned_range)
                )
            # Safe to collect: this is a subset of the files the scan has already listed.
            changed_files = {
                path for (path,) in stale_df.select("_path").distinct().collect()
            }
            outdated_files = sorted(
                changed_files.union(find_files_to_compact(scan_df, depth))
            )
        key_ranges.write_range_partitioned(table, df, ranges, folder)
        if outdated_files:
            # Write unchanged rows separately so later updates to hot keys do not rewrite them.
            unchanged_df = anti_join(self._scan(table, outdated_files), keys)
            key_ranges.write_range_partitioned(table, unchanged_df, ranges, folder)
        if (outdated_files or not self.holds(table)) and not _list_visible_children(
            Location(self.spark, folder)
        ):
            first_range_files = _list_visible_children(
                self._root / table.name / FIRST_RANGE_FOLDER
            )
            if {f"{FIRST_RANGE_FOLDER}/{name}" for name in first_range_files} <= set(
                outdated_files
            ):
                key_ranges.write_empty_table(table, df, folder)
        return outdated_files

    def _move_into_place(self) -> None:
        """Commit staged files, removing old ones first so readers never see duplicates. Idempotent."""
        ready_dir = self._root / _READY_DIR
        for name in self._root.children():
            if (
                name.startswith("_staging")
                and not (self._root / name / _SUPERSEDED_DIR).exists()
            ):
                (self._root / name / _SUPERSEDED_DIR).create_empty_file()

        def archive_file(table_file: tuple[str, str]) -> None:
            name, path = table_file
            if (self._root / name / path).exists():
                (self._root / name / path).move_to(ready_dir / name / "old" / path)

        table_names = ready_dir.children()
        markers = [
            (name, marker)
            for name in table_names
            for marker in _list_visible_children(ready_dir / name / "outdated")
        ]
        map_concurrently(
            archive_file, [(name, marker.replace(",", "/")) for name, marker in markers]
        )
        moves = [(ready_dir / name / "new", self._root / name) for name in table_names]
        _merge_directories(
            [(source, target) for source, target in moves if source.exists()]
        )
        ready_dir.move_to(self._root / REPLACED_DIR / generate_run_id())


def _find_ranges_for_keys(
    table: Table, keys: DataFrame, existing_ranges: set[str]
) -> set[str]:
    """Prune the existing ranges of the keys' partitions to those that may contain the keys."""
    if len(existing_ranges) == len(set(map(posixpath.dirname, existing_ranges))):
        return existing_ranges
    assigned_ranges = (
        keys.select(key_ranges.assign_key_range(table, existing_ranges))
        .distinct()
        .collect()
    )
    return existing_ranges.intersection(path for (path,) in assigned_ranges)


def _merge_directories(moves: list[_Move]) -> None:
    """Merge source directories into their targets breadth-first, with one rename per new subtree."""

    def move_or_descend(move: _Move) -> list[_Move]:
        source, target = move
        if target.exists():
            return [
                (source / name, target / name)
                for name in _list_visible_children(source)
            ]
        source.move_to(target)
        return []

    while moves:
        moves = [
            move
            for child_moves in map_concurrently(move_or_descend, moves)
            for move in child_moves
        ]


def _list_visible_children(folder: Location) -> list[str]:
    return [name for name in folder.children() if not name.startswith(("_", "."))]


def _list_partition_folders(folder: Location, column: str) -> list[str]:
    names = _list_visible_children(folder)
    if not all(name.startswith(f"{column}=") for name in names):
        raise ValueError(
            f"A keyed table holds only folders of keys, but {folder} has other files"
        )
    return names
