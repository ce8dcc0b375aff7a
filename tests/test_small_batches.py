"""Tests that micro-batch cost scales with batch size rather than the amount of stored data.

Files that a batch must not read are deliberately corrupted while it runs.
"""

import random
import re
from pathlib import Path

import pytest

from opstally.operators import connections
from opstally.sinks.daily import DailyTable, compute_time_ranges
from opstally.sinks.key_ranges import ROWS_PER_FILE_CONF
from opstally.sources.tables import BYTES_PER_BATCH_CONF
from opstally.streaming import operations, sockets
from tests.support import (
    assert_matches_sql,
    timestamp_at,
    capture_executed_plans,
    make_billing_line,
    list_visible_files,
    session_settings,
    collect_tuples,
    unreadable,
)

SECONDS_PER_DAY = 86_400


def make_event(event_id, kind, seconds, socket_id="s", server="one"):
    keys = {"event_id": event_id, "server": server, "socket_id": socket_id}
    return {**keys, "kind": kind, "ts": timestamp_at(seconds)}


def get_partition_files(output, partition_value):
    return {
        file
        for file in list_visible_files(output)
        if f"={partition_value}/" in str(file)
    }


def test_single_month_batch_leaves_other_month_partitions_untouched(
    spark, tables, output
):
    months = ["2025-01", "2025-02", "2025-03"]
    lines = [
        make_billing_line(str(n), f"{month}-05", "compute", 1)
        for month in months
        for n in range(30)
    ]
    operations.ledger_totals_stream(spark, tables(cost_ledger=lines), output=output)
    other_files = get_partition_files(output, "2025-01") | get_partition_files(
        output, "2025-03"
    )
    with unreadable(other_files):
        data_dir = tables(cost_ledger=lines[30:50])
        totals_df = operations.ledger_totals_stream(spark, data_dir, output=output)
    assert other_files < list_visible_files(output)
    assert_matches_sql(operations.ledger_totals_stream, totals_df.toArrow(), data_dir)


def test_broadcast_reach_skips_connections_closed_on_earlier_days(
    spark, tables, output
):
    job = sockets.broadcast_reach_stream
    initial_events = [
        make_event(1, "connect", 0, "gone"),
        make_event(2, "disconnect", 9, "gone"),
    ]
    initial_events += [
        make_event(3, "connect", 0, "stays"),
        make_event(4, "message", 5, "gone"),
    ]
    job(spark, tables(socket_events=initial_events), output=output)
    # Socket ID "gone" is reused, but its connection ended at its first disconnect.
    new_events = [
        make_event(5, "connect", 2 * SECONDS_PER_DAY, "gone"),
        make_event(6, "message", 2 * SECONDS_PER_DAY + 1, "gone"),
    ]
    new_events += [
        make_event(7, "disconnect", 2 * SECONDS_PER_DAY + 2, "stays"),
        make_event(8, "message", 2 * SECONDS_PER_DAY + 2),
    ]
    with unreadable(get_partition_files(output, "2025-05-25")):
        reach_df = job(spark, tables(socket_events=new_events), output=output)
    expected = {(4, 2, True), (6, 1, False), (8, 0, False)}
    assert collect_tuples(reach_df, "event_id", "recipients", "sender_open") == expected
    closed_df = spark.read.parquet(f"{output}/closed_connections")
    socket_end_days = collect_tuples(
        closed_df.selectExpr("socket_id", "string(end_day)")
    )
    assert socket_end_days == {("gone", "2025-05-25"), ("stays", "2025-05-27")}
    assert spark.read.parquet(f"{output}/open_connections").isEmpty()


def test_counts_recipients_without_reading_open_connections(spark, tables, output):
    job = sockets.broadcast_reach_stream
    initial_events = [make_event(n, "connect", n, f"socket{n}") for n in range(50)]
    job(spark, tables(socket_events=initial_events), output=output)
    new_events = [
        make_event(50, "message", SECONDS_PER_DAY, "socket7"),
        make_event(51, "message", SECONDS_PER_DAY, "socket7", "two"),
    ]
    with unreadable(
        list_visible_files(f"{output}/open_connections")
        | get_partition_files(output, "2025-05-25")
    ):
        reach_df = job(spark, tables(socket_events=new_events), output=output)
    expected = {(50, 50, True), (51, 0, False)}
    assert collect_tuples(reach_df, "event_id", "recipients", "sender_open") == expected
    assert collect_tuples(
        spark.read.parquet(f"{output}/open_counts"), "server", "open"
    ) == {("one", 50)}


def test_late_connection_recomputes_reach_only_within_its_lifetime(
    spark, tables, output
):
    job = sockets.broadcast_reach_stream
    initial_events = [
        make_event(n, "message", n * SECONDS_PER_DAY, "late") for n in range(3)
    ]
    job(spark, tables(socket_events=initial_events), output=output)
    late_events = [
        make_event(3, "connect", SECONDS_PER_DAY, "late"),
        make_event(4, "disconnect", SECONDS_PER_DAY + 9, "late"),
    ]
    with unreadable(
        get_partition_files(output, "2025-05-25")
        | get_partition_files(output, "2025-05-27")
    ):
        reach_df = job(spark, tables(socket_events=late_events), output=output)
    expected = {(0, 0, False), (1, 1, True), (2, 0, False)}
    assert collect_tuples(reach_df, "event_id", "recipients", "sender_open") == expected


def test_late_events_with_zero_net_delta_still_update_sender_open(
    spark, tables, output
):
    job = sockets.broadcast_reach_stream
    initial_events = [
        make_event(1, "connect", 0, "a"),
        make_event(2, "message", 9, "a"),
        make_event(3, "message", 9),
    ]
    job(spark, tables(socket_events=initial_events), output=output)
    late_events = [make_event(4, "disconnect", 5, "a"), make_event(5, "connect", 5)]
    job(spark, tables(socket_events=late_events), output=output)
    files_before = list_visible_files(f"{output}/reach")
    data_dir = tables(socket_events=initial_events + late_events)
    reach_df = job(spark, data_dir, output=output)
    assert collect_tuples(reach_df, "event_id", "recipients", "sender_open") == {
        (2, 1, False),
        (3, 1, True),
    }
    assert list_visible_files(f"{output}/reach") == files_before
    log_df = spark.read.parquet(f"{data_dir}/socket_events.parquet").distinct()
    batch_reach_df = connections.reach(
        log_df.filter("kind = 'message'"), connections.compute_lifetimes(log_df)
    )
    assert collect_tuples(reach_df) == collect_tuples(batch_reach_df)


def test_closing_session_skips_other_key_ranges_and_earlier_messages(
    spark, tables, output
):
    job = sockets.closed_session_stream
    socket_ids = [f"socket{n}" for n in range(120)]
    initial_events = [
        make_event(n, "connect", 0, socket_id) for n, socket_id in enumerate(socket_ids)
    ]
    initial_events += [make_event(200 + n, "message", n, "socket7") for n in range(3)]
    initial_events += [make_event(300, "disconnect", 1, "socket8")]
    with session_settings(spark, {ROWS_PER_FILE_CONF: "15"}):
        job(spark, tables(socket_events=initial_events), output=output)
        open_df = spark.read.parquet(f"{output}/open_sessions").filter(
            "socket_id = 'socket7'"
        )
        target_range = Path(
            open_df.select("_metadata.file_path").first()[0]
        ).parent.name
        other_files = {
            f
            for f in list_visible_files(f"{output}/open_sessions")
            if f.parent.name != target_range
        }
        new_events = [
            make_event(400, "message", SECONDS_PER_DAY, "socket7"),
            make_event(401, "disconnect", SECONDS_PER_DAY, "socket7"),
        ]
        with unreadable(other_files | get_partition_files(output, "2025-05-25")):
            closed_df = job(spark, tables(socket_events=new_events), output=output)
    assert len(other_files) > 3
    assert collect_tuples(closed_df, "socket_id", "message_count") == {
        ("socket7", 4),
        ("socket8", 0),
    }


@pytest.mark.parametrize(
    "job", [sockets.closed_session_stream, sockets.broadcast_reach_stream]
)
def test_out_of_order_events_move_connections_between_day_partitions(
    spark, tables, output, job
):
    rng = random.Random(6)
    kinds = ["connect", "disconnect", "message", "message"]
    events = [
        make_event(
            n,
            rng.choice(kinds),
            rng.randrange(8) * SECONDS_PER_DAY // 2,
            str(n % 23),
            "ab"[n % 2],
        )
        for n in range(330)
    ]
    for start in 0, 100, 200:
        data_dir = tables(socket_events=events[start : start + 130])
    with session_settings(spark, {BYTES_PER_BATCH_CONF: "1", ROWS_PER_FILE_CONF: "10"}):
        result_df = job(spark, data_dir, output=output)
    assert (Path(output) / "_checkpoint" / "commits" / "2").exists()
    assert_matches_sql(job, result_df.toArrow(), data_dir)


def test_deduplication_pushes_down_batch_time_ranges(spark, tables, output):
    job, results = sockets.welcome_message_stream, []
    connect_events = [make_event(n, "connect", 600 * n) for n in range(30)]
    job(spark, tables(socket_events=connect_events), output=output)
    data_dir = tables(
        socket_events=[make_event(1, "connect", 600), make_event(99, "connect", 17_000)]
    )
    plans = capture_executed_plans(
        spark, lambda: results.append(job(spark, data_dir, output=output))
    )
    pushed_filters = " ".join(re.findall("PushedFilters: .*", "".join(plans)))
    assert (
        "LessThanOrEqual(ts,2025-05-25" in pushed_filters
        and pushed_filters.count("GreaterThanOrEqual(ts") >= 2
    )
    assert sorted(row.event_id for row in results[0].collect()) == [*range(30), 99]


def test_merged_time_ranges_cover_all_sparse_timestamps(spark, output):
    events_df = spark.range(-60, 200).selectExpr(
        "id", "timestamp_seconds(id * 3600) AS ts"
    )
    table = DailyTable(spark, output, "events", events_df.schema.toDDL())
    table.add(events_df, ["id"])
    requested_df = events_df.filter("id % 2 = 0 AND id NOT BETWEEN 1 AND 100")
    matched_ids = {
        row.id for row in table.during(compute_time_ranges(requested_df)).collect()
    }
    assert {
        row.id for row in requested_df.collect()
    } <= matched_ids and matched_ids.isdisjoint(range(1, 101))


def test_batch_writes_one_file_per_queue_regardless_of_input_partitions(
    spark, tables, output
):
    rules = [
        {
            "rule_id": n,
            "kind": "event_filter",
            "rule_set": f"target{n}",
            "event_filter": {},
        }
        for n in range(3)
    ]
    tables(config_rules=rules)
    for file_index in range(6):
        push_events = [
            {
                "event_id": 20 * file_index + n,
                "ts": timestamp_at(n),
                "event_name": "push",
            }
            for n in range(20)
        ]
        data_dir = tables(repo_events=push_events)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            operations.build_trigger_dispatch(spark, data_dir, output=output).count()
            == 360
        )
    assert len(list_visible_files(output)) == 3
