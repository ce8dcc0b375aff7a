"""Small-file compaction bounds the file count across batches without losing or duplicating rows."""

from itertools import count

import pytest
from hypothesis import given
from hypothesis import strategies as st

from opstally.sinks.daily import DailyTable
from opstally.sinks.key_ranges import ROWS_PER_FILE_CONF, Table
from opstally.sinks.small_files import (
    FILES_PER_MERGE_CONF,
    select_compaction_candidates,
)
from opstally.sinks.store import TableStore
from opstally.sources.tables import BYTES_PER_BATCH_CONF
from opstally.storage import Location
from opstally.streaming import sockets
from tests.support import (
    assert_matches_sql,
    timestamp_at,
    list_visible_files,
    session_settings,
    unreadable,
)

SECONDS_PER_DAY = 86_400
STATE_TABLE = Table(
    "state", "id bigint, day date", key=("id", "day"), partition="day", position="id"
)


@pytest.fixture
def store(spark, output):
    with session_settings(spark, {FILES_PER_MERGE_CONF: "2"}):
        yield TableStore(spark, output)


def add(store, *ids):
    ids_df = store.spark.sql(
        f"SELECT explode(array({', '.join(f'{n}L' for n in ids)})) AS id"
    )
    log_table = DailyTable(store.spark, store.folder, "log", "id bigint, ts timestamp")
    state_df = ids_df.selectExpr(
        "id", f"date_from_unix_date(int(id DIV {SECONDS_PER_DAY})) AS day"
    )
    store.upsert(
        {
            STATE_TABLE: state_df,
            log_table: ids_df.selectExpr("id", "timestamp_seconds(id) AS ts"),
        }
    )


def read_stored_ids(store, table_name):
    return sorted(
        row.id
        for row in store.spark.read.parquet(f"{store.folder}/{table_name}").collect()
    )


@given(st.lists(st.integers(1, 1_000), min_size=1, max_size=200), st.integers(2, 16))
def test_compaction_bounds_file_count_and_write_amplification(batch_sizes, min_files):
    files = {}
    rewritten_rows = 0
    max_doublings = sum(batch_sizes).bit_length()
    for batch_id, row_count in enumerate(batch_sizes):
        if compacted_rows := sum(
            map(files.pop, select_compaction_candidates(files, min_files))
        ):
            files[f"merged{batch_id}"] = compacted_rows
            rewritten_rows += compacted_rows
        files[f"batch{batch_id}"] = row_count
        assert len(files) <= min_files + max_doublings + 1
    assert rewritten_rows <= sum(batch_sizes) * max_doublings


def test_compaction_skips_much_larger_files():
    assert select_compaction_candidates({"old": 900, "a": 5, "b": 4, "c": 6}, 3) == [
        "b",
        "a",
        "c",
    ]
    assert select_compaction_candidates({"old": 900, "a": 5, "b": 4}, 3) == []


def test_compacts_only_partitions_written_by_batch(store):
    for row_id in 0, 1:
        add(store, row_id, SECONDS_PER_DAY + row_id)
    first_day_files = {
        file
        for file in list_visible_files(store.folder)
        if "day=1970-01-01" in str(file)
    }
    second_day_files = list_visible_files(store.folder) - first_day_files
    with unreadable(first_day_files):
        add(store, SECONDS_PER_DAY + 2)
    files = list_visible_files(store.folder)
    assert (
        first_day_files < files
        and files.isdisjoint(second_day_files)
        and len(files) == 8
    )
    for name in "state", "log":
        assert read_stored_ids(store, name) == [
            0,
            1,
            SECONDS_PER_DAY,
            SECONDS_PER_DAY + 1,
            SECONDS_PER_DAY + 2,
        ]


@pytest.mark.parametrize("moves", [2, 6])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    store, monkeypatch, moves
):
    def move_or_interrupt(source, target):
        if next(move_counter) == moves:
            raise KeyboardInterrupt
        original_move(source, target)

    move_counter = count()
    original_move = Location.move_to
    for row_id in 0, 1:
        add(store, row_id)
    monkeypatch.setattr(Location, "move_to", move_or_interrupt)
    with pytest.raises(KeyboardInterrupt):
        add(store, 2)
    reopened = TableStore(store.spark, store.folder)
    assert (
        read_stored_ids(reopened, "state")
        == read_stored_ids(reopened, "log")
        == [0, 1, 2]
    )


def test_compaction_skips_full_files_of_hot_key(spark, store):
    table = Table("lines", "id bigint, name string", key=("name",), position="0L")
    with session_settings(spark, {ROWS_PER_FILE_CONF: "10"}):
        store.upsert({table: spark.range(40).selectExpr("id", "'hot' AS name")})
        full_files = list_visible_files(store.folder)
        store.upsert({table: spark.sql("SELECT 40L AS id, 'other' AS name")})
    assert len(full_files) == 4 and full_files < list_visible_files(store.folder)


def test_repeatedly_emptied_table_keeps_one_file(spark, store):
    table = Table("open", "id bigint", key=("id",))
    single_row_df = spark.range(1)
    for batch_df in [single_row_df, single_row_df.limit(0)] * 2:
        store.upsert({table: batch_df}, keys={table: single_row_df})
    assert (
        len(list_visible_files(store.folder)) == 1
        and read_stored_ids(store, "open") == []
    )


def test_stream_deduplicates_events_after_compaction(spark, tables, store):
    job = sockets.server_traffic_stream
    event = {"server": "a", "socket_id": "s", "kind": "connect"}
    for num_events in range(1, 5):
        data = tables(
            socket_events=[
                {**event, "event_id": n, "ts": timestamp_at(n)}
                for n in range(num_events)
            ]
        )
    with session_settings(spark, {BYTES_PER_BATCH_CONF: "1"}):
        traffic_df = job(spark, data, output=store.folder)
    assert_matches_sql(job, traffic_df.toArrow(), data)
    assert len(list_visible_files(f"{store.folder}/events")) < 4
