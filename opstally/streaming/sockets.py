"""Streaming jobs over socket server events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from opstally.operators import connections, messages
from opstally.runtime import materialize
from opstally.sinks.daily import DailyTable, compute_time_ranges
from opstally.sinks.key_ranges import Table
from opstally.sinks.outbox import Outbox
from opstally.sinks.store import TableStore
from opstally.sources.tables import filter_by_kind, stream_table
from opstally.streaming import runner
from opstally.streaming.connection_tables import (
    IS_CLOSED,
    ConnectionTables,
    split_batch,
    with_running_bounds,
)
from opstally.streaming.reach_tables import REACH_TABLE, ReachTables

TRAFFIC_TABLE = Table(
    "traffic",
    """server string, window_start timestamp, connects bigint, messages bigint,
       disconnects bigint, payload_bytes bigint, day date""",
    key=("server", "window_start", "day"),
    partition="day",
    position="unix_seconds(window_start)",
)
_SESSION_SCHEMA = """reason string, message_count bigint, all_messages bigint,
    first_message_at timestamp, last_message_at timestamp"""


def message_relay(
    spark: SparkSession,
    data_dir: str,
    *,
    environment: str | None = None,
    queue: str | None = None,
    override_queue: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Relay client messages to a queue, adding the socket ID, timestamp and environment.

    The queue name is ``override_queue``, falling back to ``queue`` and then ``websocket``. The
    environment defaults to ``dev``. Frames are written to ``frames/status=sent/queue=<name>``, and
    payloads that are not JSON objects are quarantined under ``frames/status=rejected``.
    """
    destination = messages.queue_destination(override_queue, queue)
    frames = messages.build_relay_frames(
        stream_table(spark, data_dir, "socket_events"),
        environment or messages.DEFAULT_ENVIRONMENT,
        destination,
    ).withColumn("queue", messages.queue_folder(destination))
    stored = runner.append_to_table(frames, output, "frames", ["status", "queue"])
    return stored.withColumnRenamed("message_id", "event_id").select(
        "event_id",
        "socket_id",
        "sent_at",
        "status",
        "destination",
        "body",
        "key_count",
        "text",
    )


def chat_message_stream(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Normalize client messages to the chat message schema.

    Payloads that are not JSON objects are written to ``messages/status=quarantined``.
    """
    chat_messages = messages.build_chat_messages(
        stream_table(spark, data_dir, "socket_events")
    ).selectExpr("*", "if(reason IS NULL, 'accepted', 'quarantined') AS status")
    stored = runner.append_to_table(chat_messages, output, "messages", ["status"])
    return stored.filter("status = 'accepted'").drop(
        "ts", "reason", "rejected_payload", "status"
    )


def welcome_message_stream(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Send one system welcome message to each socket as it connects."""
    welcomes = messages.welcomes(stream_table(spark, data_dir, "socket_events"))
    store = TableStore(spark, output)
    outbox = Outbox(store, "welcomes", welcomes.schema.toDDL(), ["event_id"])
    runner.for_each_batch(welcomes, store.folder, outbox.send)
    return outbox.read().drop("ts")


def server_traffic_stream(
    spark: SparkSession, data_dir: str, *, minutes: int = 5, output: str | None = None
) -> DataFrame:
    """Count connects, messages, disconnects and payload bytes per server and time window."""
    events = stream_table(spark, data_dir, "socket_events").selectExpr(
        "event_id", "ts", "server", "kind", "octet_length(payload) AS bytes"
    )

    def aggregate_traffic(windowed: DataFrame) -> DataFrame:
        return windowed.groupBy("server", "window_start", "day").agg(
            expr("count_if(kind = 'connect') AS connects"),
            expr("count_if(kind = 'message') AS messages"),
            expr("count_if(kind = 'disconnect') AS disconnects"),
            expr(
                "coalesce(sum(bytes) FILTER (WHERE kind = 'message'), 0) AS payload_bytes"
            ),
        )

    return runner.count_in_windows(
        events, "event_id", minutes, aggregate_traffic, output, TRAFFIC_TABLE
    )


def broadcast_reach_stream(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count how many connections each message reaches.

    A late-arriving connect or disconnect triggers a recount of that server's messages over the
    affected time range, so results do not depend on arrival order. Each micro-batch reads only the
    connections it opens or closes. ``open_counts`` holds the open connection count per server.
    """
    store = TableStore(spark, output)
    events = _stream_without_payloads(spark, data_dir)
    process_batch = ReachTables(store).update
    runner.for_each_batch(
        with_running_bounds(events), store.folder, process_batch, "update"
    )
    return store.read(REACH_TABLE).drop("socket_id", "day")


def closed_session_stream(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Track open connections, and record each with its message count once it has closed.

    Each connection row keeps a running message count, so closing a session normally reads no
    earlier messages, regardless of its duration. If messages fall before the connect or after the
    disconnect, the stored timestamps for those intervals are read to subtract them from the count.
    """
    store = TableStore(spark, output)
    message_times = _get_message_times_table(store)
    session_tables = ConnectionTables.named(store, "sessions", _SESSION_SCHEMA)

    def process_batch(batch: DataFrame) -> None:
        events, bounds = split_batch(batch)
        new_messages = _get_new_messages(events, message_times)
        connection_stats = connections.with_message_stats(
            bounds, new_messages, session_tables.rows_of(bounds)
        )
        updated_connections = materialize(connection_stats, "connections")
        intervals = connections.get_out_of_session_intervals(
            updated_connections.filter(IS_CLOSED)
        )
        candidate_messages = message_times.during(
            compute_time_ranges(intervals, "first", "last")
        ).unionByName(new_messages)
        sessions = materialize(
            connections.with_message_count(updated_connections, candidate_messages),
            "sessions",
        )
        session_tables.upsert(sessions, {message_times: new_messages})

    events = _stream_without_payloads(spark, data_dir)
    runner.for_each_batch(
        with_running_bounds(events), store.folder, process_batch, "update"
    )
    return store.read(session_tables.closed).select(
        *connections.CONNECTION_KEYS,
        "started_at",
        "ended_at",
        "reason",
        "message_count",
    )


def _stream_without_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "socket_events").drop("transport", "payload")


def _get_message_times_table(store: TableStore) -> DailyTable:
    schema = "event_id bigint, ts timestamp, server string, socket_id string"
    return DailyTable(store.spark, store.folder, "message_times", schema)


def _get_new_messages(events: DataFrame, message_times: DailyTable) -> DataFrame:
    message_events = filter_by_kind(events, "message").drop("kind")
    return materialize(
        message_times.unseen(message_events, ["event_id"]), "new-messages"
    )
