"""Streaming jobs for message broker frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from opstally.operators import messages
from opstally.runtime import materialize
from opstally.sinks.daily import DailyTable
from opstally.sinks.key_ranges import Table
from opstally.sinks.store import TableStore
from opstally.sources.tables import stream_frames, stream_table
from opstally.streaming import runner

DELIVERY_HISTORY_TABLE = Table(
    "messages",
    """destination string, message_id bigint, first_delivered_at timestamp,
       last_delivered_at timestamp, deliveries bigint, redelivered boolean, body string""",
    key=("destination", "message_id"),
    position="message_id",
)
_FIRST_BODY_EXPR = "struct(first_delivered_at, body IS NULL, body)"


def queue_consumer(
    spark: SparkSession,
    data_dir: str,
    *,
    queue: str = messages.DEFAULT_QUEUE,
    upstream: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Consume one queue and log each of its frames as received or empty.

    If ``upstream`` is set, read the frames from that relay or producer output folder.
    """
    if upstream:
        frames = stream_frames(spark, upstream)
    else:
        frames = stream_table(spark, data_dir, "queue_messages")
    log = messages.build_consumer_log(messages.filter_by_queue(frames, queue))
    return runner.append_to_table(log, output, "log")


def notification_producer(
    spark: SparkSession,
    data_dir: str,
    *,
    sender: str = messages.DEFAULT_SENDER,
    queue: str = "notifications",
    outbox: str = "outbox",
    output: str | None = None,
) -> DataFrame:
    """Wrap pending outbox messages in envelopes and publish them as persistent frames."""
    outbox_messages = messages.filter_by_queue(
        stream_table(spark, data_dir, "queue_messages"), outbox
    )
    destination = messages.queue_destination(queue)
    frames = messages.build_notification_frames(
        outbox_messages, sender, destination
    ).withColumn("queue", messages.queue_folder(destination))
    return messages.parse_notifications(
        runner.append_to_table(frames, output, "frames", ["queue"])
    )


def queue_redelivery_stream(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge duplicate and redelivered frames into one delivery history record per message."""
    store = TableStore(spark, output)
    message_key = list(DELIVERY_HISTORY_TABLE.key)
    schema = "destination string, message_id bigint, ts timestamp"
    deliveries = DailyTable(spark, store.folder, "deliveries", schema)

    def upsert_history(frames: DataFrame) -> None:
        # Frames with the same timestamp count as one delivery, but headers and bodies may differ.
        delivery_key = [*message_key, "ts"]
        new_deliveries = materialize(
            deliveries.unseen(frames.select(delivery_key), delivery_key),
            "new-deliveries",
        )
        stored_history = store.read(
            DELIVERY_HISTORY_TABLE, keys=frames.select(message_key)
        )
        history = (
            frames.selectExpr(
                "*", "ts AS first_delivered_at", "ts AS last_delivered_at"
            )
            .unionByName(
                new_deliveries.selectExpr(*message_key, "1L AS deliveries"),
                allowMissingColumns=True,
            )
            .unionByName(stored_history, allowMissingColumns=True)
            .groupBy(message_key)
            .agg(
                F.min("first_delivered_at").alias("first_delivered_at"),
                F.max("last_delivered_at").alias("last_delivered_at"),
                F.sum("deliveries").alias("deliveries"),
                expr("count_if(redelivered) > 0 AS redelivered"),
                expr(
                    f"min(if(first_delivered_at IS NULL, NULL, {_FIRST_BODY_EXPR})).body AS body"
                ),
            )
        )
        store.upsert({DELIVERY_HISTORY_TABLE: history, deliveries: new_deliveries})

    frames = stream_table(spark, data_dir, "queue_messages").selectExpr(
        *message_key,
        "ts",
        "body",
        """exists(headers, one -> one.header_key = 'redelivered' AND one.header_value = 'true')
           AS redelivered""",
    )
    runner.for_each_batch(frames, store.folder, upsert_history)
    return store.read(DELIVERY_HISTORY_TABLE)
