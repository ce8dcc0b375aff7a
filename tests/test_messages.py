"""Test message relay, quarantine handling and job options. All messages are synthetic."""

import json
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from opstally.operators import connections, messages
from opstally.plans.chat import socket_log
from opstally.streaming import queues, runner, sockets
from tests.support import (
    assert_matches_sql,
    timestamp_at,
    read_rows,
    collect_records,
    session_settings,
    collect_tuples,
)


def make_event(event_id, kind, seconds=0, **overrides):
    base_fields = {
        "event_id": event_id,
        "server": "one",
        "socket_id": "s",
        "kind": kind,
    }
    return {**base_fields, "ts": timestamp_at(seconds), **overrides}


def to_sent_message(row):
    sent_at = row["ts"].isoformat(timespec="milliseconds").replace("+00:00", "Z")
    try:
        metadata = {
            "socketId": row["socket_id"],
            "timestamp": sent_at,
            "environment": "dev",
        }
        body = {**json.loads(row["payload"]), **metadata}
    except (TypeError, ValueError):
        return (
            row["event_id"],
            row["socket_id"],
            sent_at,
            "rejected",
            None,
            None,
            None,
            None,
        )
    text = body["text"] if isinstance(body.get("text"), str) else None
    frame = "/queue/websocket", json.dumps(body, sort_keys=True), len(body), text
    return row["event_id"], row["socket_id"], sent_at, "sent", *frame


@pytest.mark.parametrize("source", ["sample_dir", "awkward_dir"])
def test_relay_enriches_json_objects_and_resumes(
    spark, request, tables, output, source
):
    rows = read_rows(request.getfixturevalue(source), "socket_events")
    sockets.message_relay(spark, tables(socket_events=rows[::2]), output=output)
    actual = collect_records(
        sockets.message_relay(spark, tables(socket_events=rows[1::2]), output=output)
    )
    for row in actual:
        row["body"] = row["body"] and json.dumps(
            json.loads(row["body"]), sort_keys=True
        )
    expected = Counter(to_sent_message(row) for row in rows if row["kind"] == "message")
    assert Counter(tuple(row.values()) for row in actual) == expected


def test_queue_override_takes_precedence_and_empty_means_unset():
    assert messages.queue_destination("urgent", "usual") == "/queue/urgent"
    assert messages.queue_destination("", "usual") == "/queue/usual"
    assert messages.queue_destination(None, "") == "/queue/websocket"


def test_frames_are_partitioned_by_queue_and_retain_rejected_payloads(
    spark, tables, output
):
    events = [
        make_event(1, "message", payload='{"environment":1}'),
        make_event(2, "message", payload="[]"),
    ]
    sockets.message_relay(
        spark,
        tables(socket_events=events),
        environment='q"a',
        queue="audit",
        output=output,
    )
    frames_df = spark.read.parquet(f"{output}/frames")
    (sent_frame,) = collect_records(
        frames_df.filter("status = 'sent' AND queue = 'audit'")
    )
    assert json.loads(sent_frame["body"])["environment"] == 'q"a'
    assert sent_frame["headers"] == [
        {"header_key": "content-type", "header_value": "application/json"}
    ]
    assert collect_tuples(
        frames_df.filter("status = 'rejected'"), "rejected_payload"
    ) == {("[]",)}


def test_queue_and_sender_are_configurable(spark, tables):
    frame = {
        "message_id": 1,
        "ts": timestamp_at(0),
        "destination": "/queue/outbox",
        "body": "hello",
    }
    data_dir = tables(queue_messages=[frame])
    published_df = queues.notification_producer(
        spark, data_dir, sender="ops", queue="news"
    )
    assert collect_tuples(published_df, "destination", "sender") == {
        ("/queue/news", "ops")
    }
    assert collect_tuples(
        queues.queue_consumer(spark, data_dir, queue="outbox"), "body"
    ) == {("hello",)}


def test_consumer_receives_relay_and_producer_messages(spark, awkward_dir, tmp_path):
    relay_dir = str(tmp_path / "relay")
    producer_dir = str(tmp_path / "producer")
    sent_df = sockets.message_relay(spark, awkward_dir, output=relay_dir).filter(
        "status = 'sent'"
    )
    received_df = queues.queue_consumer(spark, "unused", upstream=relay_dir)
    assert received_df.count() == sent_df.count()
    assert collect_tuples(received_df, "message_id", "body") == collect_tuples(
        sent_df, "event_id", "body"
    )

    published_df = queues.notification_producer(spark, awkward_dir, output=producer_dir)
    received_df = queues.queue_consumer(
        spark, "unused", queue="notifications", upstream=producer_dir
    )
    assert collect_tuples(received_df, "body") == collect_tuples(
        published_df, "envelope"
    )


def test_stream_with_trigger_interval_runs_until_stopped(spark, tables):
    frame = {"message_id": 1, "ts": timestamp_at(0), "destination": "/queue/websocket"}
    with session_settings(
        spark, {runner.TRIGGER_INTERVAL_CONF: "1 second"}
    ), ThreadPoolExecutor() as pool:
        consumer = pool.submit(
            queues.queue_consumer, spark, tables(queue_messages=[frame])
        )
        while not spark.streams.active and not consumer.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            tables(queue_messages=[{**frame, "message_id": 2}])
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_tuples(consumer.result(), "message_id") == {(1,), (2,)}


def test_batch_counts_late_events_and_reads_only_affected_partitions(
    spark, tables, output
):
    year = 365 * 86_400
    initial_events = [make_event(1, "connect"), make_event(4, "connect", year)]
    sockets.server_traffic_stream(
        spark, tables(socket_events=initial_events), output=output
    )
    # Write a deliberately corrupt file to a day partition that the next batch should not read.
    (Path(output) / "events" / "day=2026-05-25" / "broken.parquet").write_text(
        "not parquet"
    )
    late_events = [
        make_event(1, "connect"),
        make_event(2, "connect", 299),
        make_event(3, "connect", -year),
    ]
    traffic_df = sockets.server_traffic_stream(
        spark, tables(socket_events=late_events), output=output
    )
    expected = {(timestamp_at(0), 2), (timestamp_at(-year), 1), (timestamp_at(year), 1)}
    assert collect_tuples(traffic_df, "window_start", "connects") == expected


def test_late_connect_or_disconnect_updates_recipient_counts(spark, tables, output):
    def process_events(*events):
        counts_df = sockets.broadcast_reach_stream(
            spark, tables(socket_events=list(events)), output=output
        )
        return collect_tuples(counts_df, "event_id", "recipients", "sender_open")

    message_events = make_event(1, "message", 10), make_event(2, "message", 200_000)
    assert process_events(*message_events) == {(1, 0, False), (2, 0, False)}
    assert process_events(make_event(3, "connect", 10)) == {(1, 1, True), (2, 1, True)}
    assert process_events(make_event(4, "disconnect", 200_000)) == {
        (1, 1, True),
        (2, 0, False),
    }


def test_chat_broadcast_is_complete_across_block_boundaries(
    spark, awkward_dir, output, monkeypatch
):
    monkeypatch.setattr(connections, "_MESSAGES_PER_BLOCK", 3)
    monkeypatch.setattr(connections, "_BLOCKS_PER_STRETCH", 2)
    job = socket_log.chat_broadcast
    assert_matches_sql(
        job, job(spark, awkward_dir, output=output).toArrow(), awkward_dir
    )
    rejected = collect_tuples(
        spark.read.parquet(f"{output}/quarantine"), "rejected_payload"
    )
    assert {("[1]",), (None,)} <= rejected and ("{ }",) not in rejected
