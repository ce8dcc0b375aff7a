"""Message latency from producer to first delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    pmod,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from opstally.functions.basics import prevent_inlining
from opstally.functions.dates import parse_iso_timestamp
from opstally.functions.json_objects import (
    get_member_json,
    object_members,
    json_to_text,
)
from opstally.operators.joins import skew_join
from opstally.operators.ordering import with_running_totals
from opstally.runtime import materialize

_MESSAGE_KEYS = ["destination", "message_id"]
_HOUR_KEYS = ["destination", "hour_start"]


def get_first_deliveries(frames: DataFrame) -> DataFrame:
    """Return the ``ts`` and ``delay`` (in microseconds) of each message's earliest frame.

    The delay is measured from the ``timestamp`` in the frame's JSON body, and is null if that is
    missing or invalid. Ties on ``ts`` are broken by the first body in code point order. Bodies are
    parsed map-side and only shuffled in the rare case that tied frames have different delays.
    """
    first_deliveries = materialize(
        _with_delay(frames)
        .groupBy(_MESSAGE_KEYS)
        .agg(
            expr("min(struct(ts, delay)) AS shortest"),
            expr("min(struct(ts, delay IS NULL, -delay, delay)) AS longest"),
        )
        .selectExpr(
            *_MESSAGE_KEYS, "shortest.*", "shortest.delay <=> longest.delay AS agreed"
        ),
        "first-deliveries",
    )
    resolved = first_deliveries.filter("agreed").drop("agreed")
    conflicts = first_deliveries.filter("NOT agreed")
    if conflicts.isEmpty():
        return resolved
    join_keys = [*_MESSAGE_KEYS, "ts"]
    tied_frames = skew_join(
        frames, conflicts.select(join_keys), join_keys, spread=["body"], how="left_semi"
    )
    return resolved.unionByName(
        _with_delay(tied_frames.groupBy(join_keys).agg(F.min("body").alias("body")))
    )


def compute_hourly_latency(deliveries: DataFrame) -> DataFrame:
    """Compute message counts and latency percentiles per destination and UTC hour.

    Percentiles cover only the ``stamped`` messages, which have a valid timestamp. Equal delays are
    pre-aggregated and ranked in range partitions, so a busy hour is not sent to a single task.
    """
    seconds = unix_seconds("ts")
    hour_start = timestamp_seconds(seconds - pmod(seconds, lit(3600))).alias(
        "hour_start"
    )
    delay_counts = materialize(
        deliveries.groupBy("destination", hour_start, "delay").count(), "delays"
    )
    timestamped_count = expr("if(delay IS NULL, 0, count)")
    hourly_totals = delay_counts.groupBy(_HOUR_KEYS).agg(
        F.sum("count").alias("messages"), F.sum(timestamped_count).alias("stamped")
    )
    ranked = with_running_totals(
        delay_counts, _HOUR_KEYS, ["delay"], {"place": timestamped_count}
    )

    def percentile(percent: int) -> Column:
        return expr(f"min(delay) FILTER (WHERE 100 * place >= {percent} * stamped)")

    return (
        skew_join(ranked, hourly_totals, _HOUR_KEYS, spread=["delay"], how="inner")
        .groupBy(*_HOUR_KEYS, "messages", "stamped")
        .agg(
            percentile(50).alias("p50_micros"),
            percentile(99).alias("p99_micros"),
            F.max("delay").alias("max_micros"),
        )
    )


def _with_delay(frames: DataFrame) -> DataFrame:
    timestamp_json = prevent_inlining(
        get_member_json(object_members("body"), "timestamp")
    )
    delay = unix_micros("ts") - unix_micros(parse_iso_timestamp(json_to_text("stamp")))
    return frames.withColumn("stamp", timestamp_json).select(
        *_MESSAGE_KEYS, "ts", delay.alias("delay")
    )
