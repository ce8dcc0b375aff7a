"""Run streaming queries and persist their output.

On restart, Spark replays the last micro-batch. Every job's writes are idempotent, so no data is
lost or duplicated. No job uses a watermark: events are processed however late they arrive, and
event history is stored in tables partitioned by day. Streaming state holds only one small entry
per aggregate or connection.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from opstally.functions.dates import utc_date
from opstally.runtime import (
    SHUFFLE_PARTITIONS_CONF,
    fallback_settings,
    materialize,
    new_scratch_path,
    scratch_scope,
    get_shuffle_partitions,
)
from opstally.sinks.daily import DailyTable
from opstally.sinks.key_ranges import Table
from opstally.sinks.store import TableStore
from opstally.storage import Location

TRIGGER_INTERVAL_CONF = "spark.opstally.stream.interval"

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
# Use RocksDB because state has an entry per aggregate or connection and outgrows the executor heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a mounted file system, renames are atomic and Hadoop already writes checksums. Spark's defaults
# would spawn several processes for every checkpoint file.
_MOUNTED_CHECKPOINT_CONFIG = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def append_to_table(
    df: DataFrame, output: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append a stream to the Parquet table ``<output>/<name>`` and read the table back."""
    spark = df.sparkSession
    folder = output or new_scratch_path(spark, name)
    table_path = f"{folder}/{name}"
    writer = (
        df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", table_path)
    )
    _run_query(spark, writer, folder)
    return spark.read.schema(df.schema).parquet(table_path)


def for_each_batch(
    df: DataFrame,
    folder: str,
    batch_fn: Callable[[DataFrame], object],
    mode: str = "append",
) -> None:
    """Call ``batch_fn`` on each micro-batch, materialized in scratch space for repeated reads."""
    # The stream's own session disables AQE, which is needed to size a batch's files and joins.
    spark = df.sparkSession

    def process_batch(batch: DataFrame, _: int) -> None:
        with scratch_scope():
            batch_fn(materialize(batch, "batch", spark))

    _run_query(
        spark, df.writeStream.foreachBatch(process_batch).outputMode(mode), folder
    )


def upsert_into_table(df: DataFrame, output: str | None, table: Table) -> DataFrame:
    """Upsert a streaming aggregation into a keyed table and read the table back."""
    store = TableStore(df.sparkSession, output)

    def upsert_batch(updates: DataFrame) -> None:
        store.upsert({table: updates}, keys={table: updates})

    for_each_batch(df, store.folder, upsert_batch, "update")
    return store.read(table)


def count_in_windows(
    events: DataFrame,
    event_key: str,
    window_minutes: int,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    output: str | None,
    table: Table,
) -> DataFrame:
    """Maintain a table of tumbling-window sums over deduplicated events.

    ``aggregate_fn`` receives a batch's new events, with ``window_start`` and the window's ``day``,
    and returns their aggregates as table rows. These are added to the stored totals in the same
    upsert that records the events as processed, so replaying a batch is idempotent.
    """
    if window_minutes < 1 or 24 * 60 % window_minutes:
        raise ValueError(f"Windows of {window_minutes} minutes do not divide a day")
    spark = events.sparkSession
    store = TableStore(events.sparkSession, output)
    seen_events = DailyTable(spark, store.folder, "events", events.schema.toDDL())
    window_offset = pmod(unix_seconds("ts"), lit(60 * window_minutes))
    window_start = timestamp_seconds(unix_seconds("ts") - window_offset)

    def update_totals(batch: DataFrame) -> None:
        new_events = materialize(seen_events.unseen(batch, [event_key]), "new-events")
        totals = aggregate_fn(
            new_events.withColumns(
                {"window_start": window_start, "day": utc_date("ts")}
            )
        )
        if store.holds(table):
            batch_totals = materialize(totals, "new-counts")
            combined_df = batch_totals.unionByName(
                store.read(table, batch_totals.select(*table.key))
            )
            sums = [
                F.sum(name).alias(name) for name in combined_df.drop(*table.key).columns
            ]
            totals = combined_df.groupBy(*table.key).agg(*sums)
        store.upsert({table: totals, seen_events: new_events})

    for_each_batch(events, store.folder, update_totals)
    return store.read(table).drop("day")


def _run_query(spark: SparkSession, writer: DataStreamWriter, folder: str) -> None:
    """Process all available input or, if ``TRIGGER_INTERVAL_CONF`` is set, run until stopped."""
    checkpoint = f"{folder}/_checkpoint"
    interval = spark.conf.get(TRIGGER_INTERVAL_CONF, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_config = (
        _MOUNTED_CHECKPOINT_CONFIG
        if Location(spark, checkpoint).scheme == "file"
        else {}
    )
    shuffle_config = {SHUFFLE_PARTITIONS_CONF: str(get_shuffle_partitions(spark))}
    with fallback_settings(
        spark, _ROCKSDB_STATE_CONFIG | checkpoint_config | shuffle_config
    ):
        query = (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
