"""Publish Spark output files to fixed paths such as ``<account>/2025/04/details.parquet``.

Spark only writes ``column=value`` directories with generated file names, so files are moved after
the write. The moves run on executors because there is one file per account. No rows are read.
"""

from __future__ import annotations

import functools
import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from opstally.runtime import register_pickle_by_value
from opstally.sinks.tables import REPLACED_DIR, generate_run_id, staging_folder
from opstally.sources.trees import repartition_by_path
from opstally.storage import Location

register_pickle_by_value(__name__)


def check_writable(spark: SparkSession, output_dir: str) -> None:
    """Raise an error unless ``output_dir`` is an existing, writable directory."""
    if not Location(spark, output_dir).is_folder():
        raise FileNotFoundError(
            f"The destination {output_dir} does not exist or is not a folder"
        )
    with staging_folder(spark, output_dir) as staging_dir:
        Location(spark, f"{staging_dir}/probe").create_empty_file()


def publish_files(root: str, moves_df: DataFrame) -> None:
    """Move each ``source`` file to its ``path``, both relative to ``root``. Raise on any failure.

    An existing destination file is archived under ``_replaced``, even when ``source`` is null.
    """
    archive = f"{REPLACED_DIR}/{generate_run_id()}"
    apply_moves = functools.partial(
        _move_files, Location(moves_df.sparkSession, root).arrow_uri, archive
    )
    published_df = repartition_by_path(moves_df.select("source", "path")).mapInArrow(
        apply_moves, "path string"
    )
    published_df.write.format("noop").mode("append").save()


def _move_files(
    uri: str, archive: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)

    def exists(path: str) -> bool:
        return fs.get_file_info(f"{root}/{path}").is_file

    def move(source: str, target: str) -> None:
        fs.create_dir(posixpath.dirname(f"{root}/{target}"))
        fs.move(f"{root}/{source}", f"{root}/{target}")

    for batch in batches:
        for source, path in zip(batch["source"].to_pylist(), batch["path"].to_pylist()):
            moved_by_previous_attempt = source and not exists(source) and exists(path)
            if moved_by_previous_attempt:
                continue
            if exists(path):
                move(path, f"{archive}/{path}")
            if source:
                move(source, path)
        yield batch.select(["path"])
