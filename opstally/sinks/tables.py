"""Parquet table sink. Spark tasks write the tables, and a rerun overwrites them.

A run writes to a hidden staging folder and commits its tables only when all are complete. Previous
versions are archived under ``_replaced``, which Parquet readers skip; no run deletes the output of
an earlier one.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from opstally.functions.basics import folder_name
from opstally.runtime import (
    fallback_settings,
    run_together,
    new_scratch_path,
    get_shuffle_partitions,
    write_parquet,
)
from opstally.sinks.folders import NO_CHECKSUM_OPTIONS, write_partitioned_with_arrow
from opstally.storage import Location

REPLACED_DIR = "_replaced"
# Tables that have this column are partitioned by it on write.
ACCOUNT_PARTITION_COLUMN = "account"

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def generate_run_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


@contextmanager
def staging_folder(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield a unique hidden staging path under ``root`` and delete it on exit."""
    folder = f"{root}/_staging-{generate_run_id()}"
    try:
        yield folder
    finally:
        Location(spark, folder).delete()


@contextmanager
def replacing(spark: SparkSession, root: str, folders: Sequence[str]) -> Iterator[str]:
    """Yield a staging path whose ``folders`` replace those under ``root`` if the block succeeds.

    A listed folder that the block does not write is archived without a replacement. All old folders
    are archived before any new one is moved in, so even an interrupted run never mixes versions.
    """
    with staging_folder(spark, root) as staging:
        yield staging
        current = Location(spark, root)
        staged = Location(spark, staging)
        archive = current / REPLACED_DIR / generate_run_id()
        for source, target in (current, archive), (staged, current):
            for folder in folders:
                if (source / folder).exists():
                    (source / folder).move_to(target / folder)


def to_single_partition(df: DataFrame, *order: str) -> DataFrame:
    """Sort into one partition, for tables bounded in size by the number of dates and services."""
    return df.repartition(1).sortWithinPartitions(*order)


def repartition_by_account(
    df: DataFrame, *order: str, spread: Sequence[str] = ()
) -> DataFrame:
    """Repartition and sort for a write with one partition folder per ``account_id``.

    Each account gets one file, or several if ``spread`` lists columns to split large accounts by.
    Opening files dominates the cost, so Spark must not coalesce small partitions.
    """
    return (
        df.withColumn(ACCOUNT_PARTITION_COLUMN, folder_name("account_id"))
        .repartition(
            get_shuffle_partitions(df.sparkSession), ACCOUNT_PARTITION_COLUMN, *spread
        )
        .sortWithinPartitions(ACCOUNT_PARTITION_COLUMN, *order)
    )


def write_tables(root: str, tables: Mapping[str, DataFrame], csv: bool = False) -> None:
    """Write new tables concurrently. If ``csv`` is set, also write each to ``<table>.csv``.

    On a local or mounted file system, creating the per-account files dominates the write time.
    Their checksum files are skipped there, and if several tables are partitioned by account, Arrow
    writes them. With only one such table, the rows stay in the JVM and executors need no Python.
    """
    spark = next(iter(tables.values())).sparkSession
    is_mounted = Location(spark, root).scheme == "file"
    mounted_account_tables = [
        name for name, df in tables.items() if is_mounted and _get_partition_columns(df)
    ]

    def write_table(name: str, df: DataFrame) -> None:
        options = NO_CHECKSUM_OPTIONS if name in mounted_account_tables else {}
        if name in mounted_account_tables and len(mounted_account_tables) > 1:
            write_partitioned_with_arrow(df, f"{root}/{name}", ACCOUNT_PARTITION_COLUMN)
        else:
            write_parquet(df, f"{root}/{name}", _get_partition_columns(df), **options)
        if csv:
            df.write.options(**options).partitionBy(_get_partition_columns(df)).csv(
                f"{root}/{_get_csv_path(name)}",
                header=True,
                escape='"',
                ignoreLeadingWhiteSpace=False,
                ignoreTrailingWhiteSpace=False,
            )

    run_together(
        spark, [functools.partial(write_table, *table) for table in tables.items()]
    )


def read_back(folder: str, written: DataFrame) -> DataFrame:
    """Read the table in ``folder`` using the schema of the DataFrame that was written to it."""
    return read_table_paths(written.sparkSession, folder, [""], written.schema)


def read_table_paths(
    spark: SparkSession, table: str, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read selected folders or files of a table, given as paths relative to its root."""
    reader = spark.read.schema(schema).option("basePath", table)
    # Cap listing parallelism; by default Spark launches one task per account folder.
    with fallback_settings(
        spark, {_LISTING_PARALLELISM_CONF: get_shuffle_partitions(spark)}
    ):
        return reader.parquet(*[f"{table}/{path}" for path in paths])


def save_tables(
    root: str | None,
    tables: Mapping[str, DataFrame],
    csv: bool = False,
    together: Sequence[str] = (),
    returned: Sequence[str] | None = None,
) -> list[DataFrame]:
    """Overwrite tables, keyed by their paths relative to ``root``, and read them back.

    Each folder in ``together`` is replaced as a unit, so its tables are updated atomically.
    Without a root, the tables are written to scratch space. Reading a table back lists all its
    files, so use ``returned`` to select only the tables that are needed.
    """
    spark = next(iter(tables.values())).sparkSession
    root = root or new_scratch_path(spark, "output")
    prefixes = tuple(f"{folder}/" for folder in together)
    ungrouped = [name for name in tables if not name.startswith(prefixes)]
    with replacing(
        spark, root, [*together, *ungrouped, *map(_get_csv_path, ungrouped)]
    ) as staging:
        write_tables(staging, tables, csv)
    names = tables if returned is None else returned
    return [
        read_back(f"{root}/{name}", tables[name]).drop(ACCOUNT_PARTITION_COLUMN)
        for name in names
    ]


def save_table(
    df: DataFrame, root: str | None, name: str, quarantine: DataFrame | None = None
) -> DataFrame:
    """Overwrite a job's result and optional ``quarantine`` table, and read the result back."""
    extra_tables = {} if quarantine is None else {"quarantine": quarantine}
    return save_tables(root, {name: df, **extra_tables})[0]


def _get_partition_columns(df: DataFrame) -> list[str]:
    return [ACCOUNT_PARTITION_COLUMN] if ACCOUNT_PARTITION_COLUMN in df.columns else []


def _get_csv_path(path: str) -> str:
    table, *partition_suffix = path.partition(f"/{ACCOUNT_PARTITION_COLUMN}=")
    return "".join([table, ".csv", *partition_suffix])
