"""Connection, broadcast and retention jobs for the socket log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, timestamp_micros, unix_micros

from opstally.functions.dates import timestamp_literal, utc_date
from opstally.operators import connections, messages
from opstally.runtime import materialize, new_scratch_path
from opstally.sinks.daily import DailyTable
from opstally.sinks.tables import save_table
from opstally.sources.tables import SCHEMAS, filter_by_kind, read_table


def connection_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate socket events into one row per connection: start, end, reason and message count."""
    return connections.sessions(read_table(spark, data_dir, "socket_events"))


def peak_open_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent connections per server, for sizing replicas."""
    return connections.compute_peak_concurrency(
        connections.compute_lifetimes(read_table(spark, data_dir, "socket_events"))
    )


def chat_broadcast(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fan out each chat message to connected clients and add a welcome message per connection.

    Writes the ``deliveries`` and ``quarantine`` tables and returns ``deliveries``.
    """
    events = read_table(spark, data_dir, "socket_events")
    event_columns = ["event_id", "ts", "server", "socket_id", "kind"]
    message_events = (
        filter_by_kind(events, "message").select(*event_columns, "payload").distinct()
    )
    chat_messages = materialize(
        messages.build_chat_messages(message_events), "chat-messages"
    )
    accepted = chat_messages.filter("reason IS NULL").drop(
        "socket_id", "reason", "rejected_payload"
    )
    deliveries = connections.deliveries(
        accepted, connections.compute_lifetimes(events)
    ).unionByName(
        messages.welcomes(events.select(*event_columns, "transport").distinct()),
        allowMissingColumns=True,
    )
    rejected = chat_messages.filter("reason IS NOT NULL").select(
        "event_id", "reason", "rejected_payload"
    )
    output_columns = [
        "event_id",
        "recipient",
        "server",
        "message_type",
        "text",
        "user_name",
        "sent_at",
    ]
    return save_table(
        deliveries.select(output_columns), output, "deliveries", quarantine=rejected
    )


def log_retention_purge(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: str = "2025-06-01T06:00:00",
    days: int = 7,
    output: str | None = None,
) -> DataFrame:
    """Apply the retention period to the stored socket log and count retained and expired rows.

    The stored copy is the ``log`` table, partitioned by day. Fully expired partitions are moved to
    ``_replaced``. Only the cutoff day's partition and partitions with new rows are rewritten.
    """
    if days < 0:
        raise ValueError(f"Cannot keep {days} days")
    cutoff = timestamp_micros(
        unix_micros(timestamp_literal(as_of)) - days * 86_400_000_000
    )
    events = read_table(spark, data_dir, "socket_events")
    root = output or new_scratch_path(spark, "retention")
    log_table = DailyTable(spark, root, "log", SCHEMAS["socket_events"])
    log_table.mirror(events.filter(col("ts") >= cutoff))

    retained = log_table.read().selectExpr("server", "ts", "true AS kept")
    expired = events.filter(col("ts") < cutoff).selectExpr(
        "server", "ts", "false AS kept"
    )
    return (
        retained.unionByName(expired)
        .groupBy("server", utc_date("ts").alias("log_date"))
        .agg(
            expr("count_if(kept) AS kept_rows"),
            expr("count_if(NOT kept) AS expired_rows"),
            expr("min(ts) FILTER (WHERE kept) AS oldest_kept"),
        )
    )
