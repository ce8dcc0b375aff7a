"""Write tables partitioned by a high-cardinality key to a local or mounted file system.

Without its native library, Hadoop spawns a ``chmod`` process for every local directory, file and
checksum file it creates. For small files, that overhead far exceeds the cost of writing the data.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame

from opstally.runtime import register_pickle_by_value
from opstally.storage import Location

register_pickle_by_value(__name__)

# Spark writer options for ``file:`` paths only: other stores need the default class for buffering.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_ARROW_CODECS = {"uncompressed": "none", "lz4_raw": "lz4"}


def write_partitioned_with_arrow(df: DataFrame, output_dir: str, key: str) -> None:
    """Write a new Parquet table in the ``partitionBy(key)`` layout, using Arrow on the executors.

    Each Spark partition must be sorted by ``key``, whose values must be safe as directory names.
    A failed run leaves partial output, so ``output_dir`` should be inside a staging directory.
    """
    spark = df.sparkSession
    table_dir = Location(spark, output_dir)
    if table_dir.exists():
        raise FileExistsError(f"The table {output_dir} exists already")
    table_dir.create_folder()
    codec = spark.conf.get("spark.sql.parquet.compression.codec").lower()
    write_batches = functools.partial(
        _write_partition, table_dir.arrow_uri, key, _ARROW_CODECS.get(codec, codec)
    )
    df.mapInArrow(write_batches, "path string").write.format("noop").mode(
        "append"
    ).save()
    (table_dir / "_SUCCESS").create_empty_file()


def _write_partition(
    uri: str, key: str, codec: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, table_dir = FileSystem.from_uri(uri)
    task_context = TaskContext.get()
    # Every attempt uses the same final file name, so task retries do not create duplicates.
    file_name = f"part-{task_context.partitionId():05}.parquet"
    options = {"compression": codec, "write_page_checksum": True}
    previous_value = ""
    for value, group in itertools.groupby(
        _split_batches_by_key(batches, key), itemgetter(0)
    ):
        if value <= previous_value:
            raise ValueError(f"The rows are not sorted by {key}")
        previous_value = value
        partition_dir = f"{table_dir}/{key}={value}"
        temp_path = f"{partition_dir}/.attempt-{task_context.taskAttemptId()}"
        fs.create_dir(partition_dir, recursive=False)
        key_batches = map(itemgetter(1), group)
        first_batch = next(key_batches)
        with (
            fs.open_output_stream(temp_path, buffer_size=2**16) as stream,
            pq.ParquetWriter(stream, first_batch.schema, **options) as writer,
        ):
            for batch in itertools.chain([first_batch], key_batches):
                writer.write_batch(batch)
        fs.move(temp_path, f"{partition_dir}/{file_name}")
    return iter(())


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield ``(value, slice)`` for each run of equal keys in a batch, dropping the key column."""
    for batch in batches:
        runs = pc.run_end_encode(batch[key])
        data = batch.drop_columns([key])
        bounds = itertools.pairwise([0, *runs.run_ends.to_pylist()])
        for value, (start, end) in zip(runs.values.to_pylist(), bounds):
            yield value, data.slice(start, end - start)
