"""Read stored objects from their table or from a ``<bucket>/<key>`` directory tree."""

from __future__ import annotations

import functools
import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from opstally.runtime import register_pickle_by_value
from opstally.sources.tables import SCHEMAS, read_table
from opstally.sources.trees import list_tree, iter_paths, repartition_by_path
from opstally.storage import Location

register_pickle_by_value(__name__)

_BYTES_PER_BATCH = 16 * 2**20


def read_objects(
    spark: SparkSession,
    data_dir: str,
    tree_root: str | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Read the files under ``tree_root`` if given, otherwise the ``stored_objects`` table."""
    if tree_root:
        return read_object_tree(spark, tree_root, pattern)
    if pattern:
        raise ValueError("A file name pattern needs a folder tree to search")
    return read_table(spark, data_dir, "stored_objects")


def read_object_tree(
    spark: SparkSession, root: str, pattern: str | None = None
) -> DataFrame:
    """Read files under ``root`` whose names match a glob pattern as bucket, key and content.

    Empty and hidden files are valid objects, which rules out Spark's ``binaryFile`` source.
    A file directly under the root has an empty bucket name.
    """
    location = Location(spark, root)
    if not location.exists():
        raise FileNotFoundError(f"The folder {root} does not exist")
    files = repartition_by_path(list_tree(spark, root, pattern or "*"))
    read_partition = functools.partial(_read_files, location.arrow_uri)
    return files.mapInArrow(read_partition, SCHEMAS["stored_objects"])


def _read_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    objects, batch_bytes = [], 0
    for path in iter_paths(batches):
        with fs.open_input_stream(
            posixpath.join(root, path), compression=None
        ) as stream:
            content = stream.read()
        bucket, key = path.split("/", 1) if "/" in path else ("", path)
        objects.append({"bucket": bucket, "object_key": key, "content": content})
        batch_bytes += len(path) + len(content)
        if batch_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(objects)
            objects, batch_bytes = [], 0
    if objects:
        yield pa.RecordBatch.from_pylist(objects)
