"""Stateless chat message and queue frame transforms for batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_json,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)

from opstally.functions import json_objects
from opstally.functions.basics import prevent_inlining, folder_name
from opstally.functions.dates import iso_timestamp
from opstally.sources.tables import filter_by_kind

# Defaults used when no queue, environment or sender is configured.
DEFAULT_QUEUE = "websocket"
DEFAULT_ENVIRONMENT = "dev"
DEFAULT_SENDER = "node-producer"

NOT_AN_OBJECT = "not_a_json_object"

# Metadata keys that the relay sets on every message, overwriting any client-supplied values.
_STAMPED_KEYS = ("socketId", "timestamp", "environment")


def queue_destination(*queue_names: str | None) -> str:
    """Return the destination for the first non-empty queue name, or for the default queue."""
    return f"/queue/{next(filter(None, queue_names), DEFAULT_QUEUE)}"


def queue_folder(destination: str) -> Column:
    """Return the name of the folder that stores a destination's frames."""
    return folder_name(lit(destination.removeprefix("/queue/")))


def _header(key: str, value: str) -> Column:
    return array(struct(lit(key).alias("header_key"), lit(value).alias("header_value")))


def _sent_at() -> Column:
    return iso_timestamp("ts").alias("sent_at")


def welcomes(events: DataFrame) -> DataFrame:
    """Build a welcome message for each connect event, addressed only to the connecting socket."""
    text_sql = "'Welcome to ' || server || '! Connected via ' || coalesce(transport, 'unknown')"
    return filter_by_kind(events, "connect").select(
        "event_id",
        "ts",
        "server",
        expr("socket_id AS recipient"),
        expr("'system' AS message_type"),
        expr(f"{text_sql} AS text"),
        _sent_at(),
    )


def build_chat_messages(events: DataFrame) -> DataFrame:
    """Normalize client messages to the chat schema, dropping any other payload keys.

    A payload that is not a JSON object gets a ``reason`` and is kept as ``rejected_payload``.
    """
    parsed = filter_by_kind(events, "message").withColumn(
        "members", prevent_inlining(json_objects.object_members("payload"))
    )
    with_fields = parsed.withColumns(
        {key: json_objects.get_member_json("members", key) for key in ("text", "user")}
    )
    text = when(expr("text != 'null'"), json_objects.json_to_text("text"))
    user = when(json_objects.is_truthy("user"), json_objects.json_to_text("user"))
    return with_fields.select(
        "event_id",
        "ts",
        "server",
        "socket_id",
        expr("'user' AS message_type"),
        text.alias("text"),
        user.otherwise("Anonymous").alias("user_name"),
        _sent_at(),
        expr(f"if(members IS NULL, '{NOT_AN_OBJECT}', NULL) AS reason"),
        expr("if(members IS NULL, payload, NULL) AS rejected_payload"),
    )


def build_relay_frames(
    events: DataFrame, environment: str, destination: str
) -> DataFrame:
    """Convert client messages to queue frames, adding the socket ID, timestamp and environment.

    Other JSON members are preserved verbatim. The timestamp is the stored arrival time rather than
    processing time, so replays are deterministic. A payload that is not a JSON object is marked
    ``rejected``.
    """
    members = json_objects.deduplicate_members(json_objects.object_members("payload"))
    client_members = F.filter(
        members, lambda member: ~member["key"].isin(*_STAMPED_KEYS)
    )
    metadata_values = (col("socket_id"), col("sent_at"), lit(environment))
    metadata_json = to_json(struct(*map(Column.alias, metadata_values, _STAMPED_KEYS)))
    parsed = (
        filter_by_kind(events, "message")
        .select("*", _sent_at(), prevent_inlining(client_members).alias("kept"))
        .withColumns(
            {
                "stamp": metadata_json,
                "text": json_objects.get_member_json("kept", "text"),
            }
        )
    )
    members_sql = "transform(kept, one -> one.key_json || ':' || one.value_json || ',')"
    body_sql = f"'{{' || array_join({members_sql}, '') || substring(stamp, 2)"
    is_sent = isnotnull("kept")
    return parsed.select(
        expr("event_id AS message_id"),
        "ts",
        "socket_id",
        "sent_at",
        expr("if(kept IS NULL, 'rejected', 'sent') AS status"),
        when(is_sent, destination).alias("destination"),
        expr(f"{body_sql} AS body"),
        expr(f"array_size(kept) + {len(_STAMPED_KEYS)} AS key_count"),
        when(col("text").startswith('"'), json_objects.json_to_text("text")).alias(
            "text"
        ),
        when(is_sent, _header("content-type", "application/json")).alias("headers"),
        expr("if(kept IS NULL, payload, NULL) AS rejected_payload"),
    )


def filter_by_queue(frames: DataFrame, queue: str) -> DataFrame:
    """Return the frames whose destination exactly matches ``queue``."""
    return frames.filter(col("destination") == queue_destination(queue))


def build_consumer_log(frames: DataFrame) -> DataFrame:
    """Mark each frame as ``received``, or as ``empty`` if its body is null or empty."""
    return frames.selectExpr(
        "message_id",
        "ts",
        "if(body != '', 'received', 'empty') AS status",
        "nullif(body, '') AS body",
    )


def build_notification_frames(
    messages: DataFrame, sender: str, destination: str
) -> DataFrame:
    """Build persistent frames that wrap each ``body`` in a JSON notification envelope."""
    envelope = struct(
        lit("notification").alias("type"),
        lit(sender).alias("from"),
        iso_timestamp("ts").alias("timestamp"),
        col("body").alias("text"),
    )
    return messages.select(
        "message_id",
        "ts",
        lit(destination).alias("destination"),
        _header("persistent", "true").alias("headers"),
        to_json(envelope, {"ignoreNullFields": "false"}).alias("body"),
    )


def parse_notifications(frames: DataFrame) -> DataFrame:
    """Parse each notification frame's envelope into columns, keeping the raw envelope."""
    fields = from_json(
        "body", "type string, `from` string, timestamp string, text string"
    )
    return frames.withColumn("fields", fields).selectExpr(
        "message_id",
        "destination",
        "get(filter(headers, one -> one.header_key = 'persistent'), 0).header_value AS persistent",
        "fields.timestamp AS sent_at",
        "fields.type AS message_type",
        "fields.`from` AS sender",
        "fields.text",
        "body AS envelope",
    )
