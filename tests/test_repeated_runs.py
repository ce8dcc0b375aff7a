"""Tests that stored results are unaffected by input batching, reruns and interruptions."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from opstally.plans.chat import socket_log
from opstally.plans.costs import inputs, ledger, summaries
from opstally.plans.deployments import state
from opstally.plans.pages import upkeep
from opstally.sinks.daily import DailyTable
from opstally.sources.tables import BYTES_PER_BATCH_CONF
from opstally.storage import Location
from opstally.streaming import operations, queues, sockets
from tests.support import (
    assert_matches_sql,
    timestamp_at,
    read_rows,
    session_settings,
    collect_tuples,
    write_tables,
)

STREAMS = {
    sockets.chat_message_stream: "socket_events",
    sockets.welcome_message_stream: "socket_events",
    sockets.server_traffic_stream: "socket_events",
    sockets.broadcast_reach_stream: "socket_events",
    sockets.closed_session_stream: "socket_events",
    queues.queue_consumer: "queue_messages",
    queues.notification_producer: "queue_messages",
    queues.queue_redelivery_stream: "queue_messages",
    operations.ledger_totals_stream: "cost_ledger",
    operations.denied_request_stream: "edge_requests",
    operations.build_trigger_dispatch: "repo_events",
}


def read_raw_output(result_df):
    """Read the entire directory backing a job's result as plain Parquet, bypassing the library."""
    (table_dir,) = {re.sub(r"/\w+=.*", "", file) for file in result_df.inputFiles()}
    return (
        result_df.sparkSession.read.parquet(table_dir)
        .select(result_df.columns)
        .toArrow()
    )


def delete_last_commit(output):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    commits_dir = Path(output) / "_checkpoint" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def resumed_streams(spark, awkward_dir, tmp_path_factory):
    """Run each stream on half the rows, delete its last commit, then resume with the rest."""
    root = tmp_path_factory.mktemp("streams")
    rules = read_rows(awkward_dir, "config_rules")

    def run(job, table):
        rows = read_rows(awkward_dir, table)
        job_dir = root / job.__name__
        data_dir = write_tables(
            job_dir / "data", config_rules=rules, **{table: rows[::2]}
        )
        job(spark, data_dir, output=str(job_dir / "output"))
        delete_last_commit(job_dir / "output")
        write_tables(data_dir, **{table: rows[1::2]})
        return job(spark, data_dir, output=str(job_dir / "output")).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(run, job, table) for job, table in STREAMS.items()}


def test_broadcast_reach_is_independent_of_batching(spark, awkward_dir, tables, output):
    job = sockets.broadcast_reach_stream
    rows = read_rows(awkward_dir, "socket_events")
    tables(socket_events=[row for row in rows if row["ts"] >= timestamp_at(0)])
    data_dir = tables(
        socket_events=[row for row in rows if row["ts"] <= timestamp_at(0)]
    )
    with session_settings(spark, {BYTES_PER_BATCH_CONF: "1"}):
        job(spark, data_dir, output=output)
        assert (Path(output) / "_checkpoint" / "commits" / "1").exists()
        delete_last_commit(output)
        result_df = job(spark, data_dir, output=output)
    assert_matches_sql(job, result_df.toArrow(), awkward_dir)
    assert_matches_sql(job, read_raw_output(result_df), awkward_dir)


@pytest.mark.parametrize(
    "job, table, key",
    [
        (upkeep.account_directory_load, "cost_pages", "page_no"),
        (upkeep.scheduled_cost_refresh, "cost_pages", "fetch_id"),
        (state.deployed_stack_upsert, "job_requests", "request_id"),
    ],
)
def test_handles_overlapping_and_out_of_order_loads(
    spark, awkward_dir, tmp_path, output, job, table, key
):
    rows = read_rows(awkward_dir, table)
    rules = read_rows(awkward_dir, "config_rules")
    for load_id, buckets in enumerate([{2}, {0, 2}, {1}]):
        batch_rows = [row for row in rows if row[key] % 3 in buckets]
        data_dir = write_tables(
            tmp_path / f"load{load_id}", config_rules=rules, **{table: batch_rows}
        )
        result_df = job(spark, data_dir, output=output)
    assert_matches_sql(job, result_df.toArrow(), awkward_dir)
    assert_matches_sql(job, read_raw_output(result_df), awkward_dir)


def test_upsert_without_requests_leaves_stacks_unchanged(
    spark, awkward_dir, empty_dir, output
):
    job = state.deployed_stack_upsert
    job(spark, awkward_dir, output=output)
    assert_matches_sql(job, job(spark, empty_dir, output=output).toArrow(), awkward_dir)


def test_ledger_handles_overlapping_loads_and_reports_prune_month_partitions(
    spark, awkward_dir, output
):
    job = ledger.ledger_month_load
    late_df = job(spark, awkward_dir, delivered_from="2025-01-01", output=output)
    assert collect_tuples(late_df, "last_delivered_at") == {(timestamp_at(0),)}
    job(
        spark, awkward_dir, delivered_before="2024-12-02T00:00:00.000001", output=output
    )
    assert_matches_sql(
        job, job(spark, awkward_dir, output=output).toArrow(), awkward_dir
    )

    with session_settings(spark, {inputs.LEDGER_PATH_CONF: output}):
        report_df = summaries.service_month_pivot(spark, "unused")
        december_df = summaries.service_month_pivot(
            spark, "unused", start="2024-12-1", end="2025-1-1"
        )
    assert_matches_sql(summaries.service_month_pivot, report_df.toArrow(), awkward_dir)
    plan = december_df._jdf.queryExecution().executedPlan().toString()
    assert "= 2024-12)]" in plan.partition("PartitionFilters")[2]


def test_purge_retains_exactly_the_unexpired_rows_after_interrupt(
    spark, tables, output, monkeypatch
):
    def purge(**options):
        socket_log.log_retention_purge(spark, data_dir, output=output, **options)
        log_df = spark.read.parquet(f"{output}/log")
        return sorted(row.event_id for row in log_df.collect()), max(
            log_df.inputFiles()
        )

    def interrupt(*_):
        monkeypatch.undo()
        raise KeyboardInterrupt

    def move_and_interrupt_next_call(source, target):
        monkeypatch.undo()
        source.move_to(target)
        monkeypatch.setattr(Location, "move_to", interrupt)

    rows = [
        {"event_id": n, "ts": timestamp_at(n), "server": "a"}
        for n in (-90_000, -1, 0, 0, 90_000)
    ]
    data_dir = tables(socket_events=rows)
    all_event_ids, latest_file = purge(days=30)
    assert all_event_ids == [-90_000, -1, 0, 0, 90_000]
    monkeypatch.setattr(Location, "move_to", move_and_interrupt_next_call)
    with pytest.raises(KeyboardInterrupt):
        purge()
    assert purge(as_of="2025-05-26T08:00+02:00", days=1) == (
        [0, 0, 90_000],
        latest_file,
    )
    assert len(read_rows(data_dir, "socket_events")) == 5


def test_temp_files_from_aborted_append_are_not_committed(spark, output):
    events_df = spark.sql(
        "SELECT 1L AS event_id, TIMESTAMP '2025-05-25 06:00:00Z' AS ts"
    )
    events_df.write.parquet(
        f"{output}/events/_temporary/0/task_1_0001_m_000000/day=2025-05-25"
    )
    table = DailyTable(spark, output, "events", events_df.schema.toDDL())
    table.add(events_df, ["event_id"])
    assert table.read().count() == 1
