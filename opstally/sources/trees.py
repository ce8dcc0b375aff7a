"""Distributed directory listing that runs on executors and returns a DataFrame.

Spark's built-in listing collects every path on the driver, and skips empty files and names that
start with ``.`` or ``_``.
"""

from __future__ import annotations

import fnmatch
import functools
import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from opstally.runtime import (
    materialize,
    register_pickle_by_value,
    get_shuffle_partitions,
)
from opstally.storage import Location

register_pickle_by_value(__name__)


def list_folders(
    spark: SparkSession, root: str, folders: DataFrame | str = "", pattern: str = "*"
) -> DataFrame:
    """List the direct children of one folder, or of each folder in a DataFrame's ``path`` column.

    Returns ``path`` (relative to ``root``) and ``is_file`` for all subfolders and for files whose
    names match the glob pattern. A missing folder is treated as empty.
    """
    if isinstance(folders, str):
        folders = spark.range(0, 1, numPartitions=1).select(lit(folders).alias("path"))
    else:
        folders = repartition_by_path(folders)
    list_entries = functools.partial(
        _list_folder_entries, Location(spark, root).arrow_uri, pattern
    )
    return materialize(
        folders.mapInArrow(list_entries, "path string, is_file boolean"), "listing"
    )


def list_tree(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Return the ``path`` of every file under ``root`` whose name matches a glob pattern.

    The tree is listed breadth-first, so large subtrees are also distributed across the cluster.
    """
    levels = [list_folders(spark, root, pattern=pattern)]
    while not (subfolders := levels[-1].filter("NOT is_file")).isEmpty():
        levels.append(list_folders(spark, root, subfolders, pattern))
    return (
        functools.reduce(DataFrame.unionByName, levels).filter("is_file").select("path")
    )


def repartition_by_path(df: DataFrame) -> DataFrame:
    """Repartition by ``path`` without size-based coalescing, as file opens dominate the cost."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), "path")


def iter_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    """Yield the ``path`` values from a task's record batches."""
    for batch in batches:
        yield from batch["path"].to_pylist()


def _list_folder_entries(
    uri: str, pattern: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    for folder in iter_paths(batches):
        selector = FileSelector(posixpath.join(root, folder), allow_not_found=True)
        entries = [
            {"path": posixpath.join(folder, entry.base_name), "is_file": entry.is_file}
            for entry in fs.get_file_info(selector)
            if not entry.is_file or fnmatch.fnmatchcase(entry.base_name, pattern)
        ]
        if entries:
            yield pa.RecordBatch.from_pylist(entries)
