"""Socket connection sessions, concurrency and message delivery.

A connection is keyed by server and socket id. It is open from its earliest connect (inclusive)
to its earliest disconnect (exclusive), or indefinitely if it has no disconnect. Overlaps are
computed with a sweep line over each server's events instead of a range join between messages and
connections. The sweep is range-partitioned evenly, so a busy server does not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, struct, when

from opstally.operators.joins import skew_join
from opstally.operators.ordering import with_running_totals
from opstally.runtime import materialize, get_shuffle_partitions

CONNECTION_KEYS = ["server", "socket_id"]

_WAS_OPEN_CONDITION = "(ended_at IS NULL OR ended_at > started_at)"
_MAX_LONG = 2**63 - 1
_MAX_TIMESTAMP = "TIMESTAMP '9999-12-31 23:59:59.999999Z'"
_MESSAGES_PER_BLOCK = 64
_BLOCKS_PER_STRETCH = 4_096


def sessions(events: DataFrame) -> DataFrame:
    """Return one row per connection with its earliest connect and disconnect and message count."""
    deduped = events.select(
        *CONNECTION_KEYS, "event_id", "ts", "kind", "transport", "reason"
    ).distinct()
    aggregated = deduped.groupBy(CONNECTION_KEYS).agg(
        expr(
            "min(struct(ts, event_id, transport)) FILTER (WHERE kind = 'connect') AS opening"
        ),
        expr(
            "min(struct(ts, event_id, reason)) FILTER (WHERE kind = 'disconnect') AS closing"
        ),
        expr("count_if(kind = 'message') AS message_count"),
    )
    return aggregated.selectExpr(
        *CONNECTION_KEYS,
        "opening.ts AS started_at",
        "closing.ts AS ended_at",
        "opening.transport",
        "closing.reason",
        "message_count",
        "unix_micros(closing.ts) - unix_micros(opening.ts) AS duration_micros",
    )


def compute_lifetimes(events: DataFrame) -> DataFrame:
    """Return ``started_at`` and ``ended_at`` for every connection that has a connect event."""
    return (
        events.filter("kind IN ('connect', 'disconnect')")
        .groupBy(CONNECTION_KEYS)
        .agg(
            expr("min(ts) FILTER (WHERE kind = 'connect') AS started_at"),
            expr("min(ts) FILTER (WHERE kind = 'disconnect') AS ended_at"),
        )
        .filter("started_at IS NOT NULL")
    )


def find_affected_connections(connections: DataFrame, events: DataFrame) -> DataFrame:
    """Return the started connections whose start or end time comes from ``events``.

    ``since`` is the earliest such time. A later connect with a reused socket id, or a second
    disconnect, has no effect.
    """
    new_bounds = events.groupBy(CONNECTION_KEYS).agg(
        expr("min(ts) FILTER (WHERE kind = 'connect') AS new_start"),
        expr("min(ts) FILTER (WHERE kind = 'disconnect') AS new_end"),
    )
    since_expr = """least(if(new_start = started_at, started_at, NULL),
                     if(new_end = ended_at, ended_at, NULL)) AS since"""
    joined = connections.join(new_bounds, CONNECTION_KEYS).selectExpr(
        *connections.columns, since_expr
    )
    return joined.filter("started_at IS NOT NULL AND since IS NOT NULL")


def step_changes(connections: DataFrame, previous: DataFrame) -> DataFrame:
    """Return the net step per connection and ``ts`` from the ``previous`` to the current bounds."""
    current_steps = _steps(connections).select(*CONNECTION_KEYS, "ts", "step")
    retractions = _steps(previous).selectExpr(*CONNECTION_KEYS, "ts", "-step")
    return net(current_steps.union(retractions), CONNECTION_KEYS)


def net(steps: DataFrame, by: Sequence[str] = ("server",)) -> DataFrame:
    """Sum the steps per group and timestamp, dropping zero totals."""
    return steps.groupBy(*by, "ts").agg(F.sum("step").alias("step")).filter("step != 0")


def get_changed_intervals(changes: DataFrame) -> DataFrame:
    """Return each server's ``first`` to ``last`` time range affected by ``step_changes``."""
    intervals = changes.groupBy(CONNECTION_KEYS).agg(
        F.min("ts").alias("first"),
        expr(f"if(sum(step) = 0, max(ts), {_MAX_TIMESTAMP}) AS last"),
    )
    return intervals.groupBy("server").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )


def with_message_stats(
    connections: DataFrame, new_messages: DataFrame, previous_stats: DataFrame
) -> DataFrame:
    """Add ``all_messages`` and the first and last message times, merged with ``previous_stats``."""
    new_stats = new_messages.selectExpr(
        *CONNECTION_KEYS,
        "1L AS all_messages",
        "ts AS first_message_at",
        "ts AS last_message_at",
    )
    merged_stats = (
        new_stats.unionByName(previous_stats.select(new_stats.columns))
        .groupBy(CONNECTION_KEYS)
        .agg(
            F.sum("all_messages").alias("all_messages"),
            F.min("first_message_at").alias("first_message_at"),
            F.max("last_message_at").alias("last_message_at"),
        )
    )
    return connections.join(merged_stats, CONNECTION_KEYS, "left").fillna(
        {"all_messages": 0}
    )


def get_out_of_session_intervals(connection_stats: DataFrame) -> DataFrame:
    """Return ``first`` to ``last`` intervals covering messages sent outside their session."""
    intervals_expr = "stack(2, first_message_at, started_at, ended_at, last_message_at) AS (first, last)"
    return connection_stats.selectExpr(intervals_expr).filter("first < last")


def with_message_count(connection_stats: DataFrame, messages: DataFrame) -> DataFrame:
    """Add the count of messages sent while open (bounds inclusive); null until the session ends.

    ``messages`` must be deduplicated and cover at least ``get_out_of_session_intervals``.
    """
    out_of_session_counts = (
        skew_join(
            messages,
            connection_stats,
            CONNECTION_KEYS,
            spread=["event_id"],
            how="inner",
        )
        .filter("ts < started_at OR ts > ended_at")
        .groupBy(CONNECTION_KEYS)
        .agg(count("*").alias("strays"))
    )
    count_expr = "if(started_at IS NULL OR ended_at IS NULL, NULL, all_messages - coalesce(strays, 0))"
    joined = connection_stats.join(out_of_session_counts, CONNECTION_KEYS, "left")
    return joined.withColumn("message_count", expr(count_expr)).drop("strays")


def _steps(connections: DataFrame) -> DataFrame:
    """Unpivot start and end times into rows whose ``step`` is the change in open connections."""
    return (
        connections.selectExpr(
            "*", "stack(2, started_at, 1, ended_at, -1) AS (ts, direction)"
        )
        .filter("ts IS NOT NULL")
        .selectExpr("*", f"if({_WAS_OPEN_CONDITION}, direction, 0) AS step")
    )


def compute_peak_concurrency(connections: DataFrame) -> DataFrame:
    """Return each server's peak number of concurrent connections and when it was first reached."""
    steps_by_ts = (
        _steps(connections)
        .groupBy("server", "ts")
        .agg(
            F.sum("step").alias("step"),
            expr("count_if(direction = 1) AS started"),
            expr("count_if(ended_at IS NULL) AS unended"),
        )
    )
    open_counts = with_running_totals(
        steps_by_ts, ["server"], ["ts"], {"open": col("step")}
    )
    return open_counts.groupBy("server").agg(
        F.sum("started").alias("connections"),
        F.sum("unended").alias("still_open"),
        F.max("open").alias("peak_open"),
        expr("if(max(open) > 0, min_by(ts, struct(-open, ts)), NULL) AS peak_at"),
    )


def reach(messages: DataFrame, connections: DataFrame) -> DataFrame:
    """Return each message's recipient count and whether the sender's connection was open."""
    message_events = messages.selectExpr(
        "event_id", *CONNECTION_KEYS, "ts", "false AS sender_open"
    )
    enriched = with_recipients(
        with_sender_open(message_events, connections), _steps(connections)
    )
    return enriched.select("event_id", "server", "ts", "recipients", "sender_open")


def with_sender_open(messages: DataFrame, connections: DataFrame) -> DataFrame:
    """Recompute ``sender_open`` for messages whose sender has a start time in ``connections``."""
    bounds = connections.select(*CONNECTION_KEYS, "started_at", "ended_at")
    is_open = expr("ts >= started_at AND (ended_at IS NULL OR ts < ended_at)")
    sender_open = when(isnull("started_at"), col("sender_open")).otherwise(is_open)
    joined = skew_join(messages, bounds, CONNECTION_KEYS, spread=["event_id"])
    return joined.withColumn("sender_open", sender_open).drop("started_at", "ended_at")


def with_recipients(messages: DataFrame, steps: DataFrame) -> DataFrame:
    """Add ``recipients``, the running total of the server's steps at each message's timestamp."""
    # Steps have a null event id, so they sort before messages with the same timestamp.
    timeline = with_running_totals(
        messages.unionByName(net(steps), allowMissingColumns=True),
        by=["server"],
        order=["ts", "event_id"],
        totals={"recipients": coalesce("step", lit(0))},
    )
    return timeline.filter("event_id IS NOT NULL").drop("step")


def deliveries(messages: DataFrame, connections: DataFrame) -> DataFrame:
    """Fan out each message to every ``recipient`` connected to its server when it was sent.

    Numbering a server's messages in time order gives each connection one contiguous range of
    sequence numbers. Payloads are joined only after numbering. Messages are grouped into blocks
    and each connection joins only the blocks in its range, so only actual deliveries are generated.
    """
    payload_cols = [name for name in messages.columns if name not in ("server", "ts")]
    numbered = materialize(
        _with_cumulative_message_count(messages, connections), "numbered-messages"
    )
    block_size = _MESSAGES_PER_BLOCK
    blocks = (
        numbered.join(
            messages.select("event_id", struct(*payload_cols).alias("message")),
            "event_id",
        )
        .groupBy("server", expr(f"(sent - 1) DIV {block_size} AS block"))
        .agg(
            expr("sort_array(collect_list(struct(sent, message))).message AS messages")
        )
    )
    received_expr = f"""slice(messages, int(greatest(first - block * {block_size}, 0)) + 1,
        int(least(last + 1, (block + 1) * {block_size}) - greatest(first, block * {block_size})))"""
    return skew_join(
        _explode_message_blocks(numbered),
        blocks,
        ["server", "block"],
        spread=["socket_id"],
    ).selectExpr("server", "socket_id AS recipient", f"inline({received_expr})")


def _with_cumulative_message_count(
    messages: DataFrame, connections: DataFrame
) -> DataFrame:
    """Union messages with connection bounds and add ``sent``, the running message count."""
    bounds = connections.filter(_WAS_OPEN_CONDITION).selectExpr(
        *CONNECTION_KEYS,
        f"""explode(array(unix_micros(started_at),
                          coalesce(unix_micros(ended_at), {_MAX_LONG}))) AS at""",
    )
    message_times = messages.selectExpr("server", "unix_micros(ts) AS at", "event_id")
    # Bounds have a null event id, so they sort before messages with the same timestamp.
    return with_running_totals(
        message_times.unionByName(bounds, allowMissingColumns=True),
        by=["server"],
        order=["at", "event_id", "socket_id"],
        totals={"sent": expr("int(event_id IS NOT NULL)")},
    )


def _explode_message_blocks(numbered: DataFrame) -> DataFrame:
    """Return a row per connection and block, with the connection's message index range.

    ``first`` and ``last`` are zero-based. Ranges are split into chunks and repartitioned before
    exploding into blocks, so long-lived connections do not cause skew.
    """
    block_size = _MESSAGES_PER_BLOCK
    chunk_size = _BLOCKS_PER_STRETCH
    return (
        numbered.filter("event_id IS NULL")
        .groupBy(CONNECTION_KEYS)
        .agg(F.min("sent").alias("first"), expr("max(sent) - 1 AS last"))
        .filter("last >= first")
        .selectExpr(
            "*",
            f"explode(sequence(first DIV {block_size}, last DIV {block_size}, {chunk_size})) AS start",
        )
        .repartition(
            get_shuffle_partitions(numbered.sparkSession), *CONNECTION_KEYS, "start"
        )
        .selectExpr(
            "*",
            f"explode(sequence(start, least(start + {chunk_size - 1}, last DIV {block_size}))) AS block",
        )
    )
