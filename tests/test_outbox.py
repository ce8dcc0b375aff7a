"""Test that the outbox writes each event exactly once and never reads or rewrites sent files."""

from itertools import count

import pytest

from opstally.sinks.daily import DailyTable
from opstally.sinks.outbox import Outbox
from opstally.sinks.small_files import FILES_PER_MERGE_CONF
from opstally.sinks.store import TableStore
from opstally.storage import Location
from tests.support import list_visible_files, session_settings, unreadable

SCHEMA = "id bigint, ts timestamp, queue string"


@pytest.fixture
def opened(spark, output):
    return lambda: Outbox(
        TableStore(spark, output), "mail", SCHEMA, ["id"], subfolders=["queue"]
    )


def make_events(spark, num_events):
    return spark.range(num_events).selectExpr(
        "id", "timestamp_seconds(id) AS ts", "'q' AS queue"
    )


def read_sent_ids(outbox):
    return sorted(row.id for row in outbox.read().collect())


def test_key_compaction_leaves_sent_files_untouched(spark, opened, output):
    outbox = opened()
    outbox.send(make_events(spark, 1))
    with session_settings(spark, {FILES_PER_MERGE_CONF: "2"}):
        for num_events in 2, 3, 4:
            with unreadable(existing_files := list_visible_files(output)):
                outbox.send(
                    make_events(spark, num_events).union(make_events(spark, num_events))
                )
            assert existing_files < list_visible_files(output)
    assert read_sent_ids(outbox) == [0, 1, 2, 3]
    assert (
        len(list_visible_files(f"{output}/_sent_mail"))
        < len(list_visible_files(output))
        == 4
    )


def test_events_deleted_by_consumer_are_not_resent(spark, opened, output):
    opened().send(make_events(spark, 2))
    for file in list_visible_files(output):
        file.unlink()
    opened().send(make_events(spark, 3))
    assert read_sent_ids(opened()) == [2]


def test_events_predating_key_table_are_not_resent(spark, opened, output):
    DailyTable(spark, output, "mail", SCHEMA, ("queue",)).add(
        make_events(spark, 2), ["id"]
    )
    opened().send(make_events(spark, 3))
    assert read_sent_ids(opened()) == [0, 1, 2]


@pytest.mark.parametrize("moves", range(4))
def test_retry_after_interrupted_move_sends_exactly_once(
    spark, opened, monkeypatch, moves
):
    def move_or_interrupt(source, target):
        if next(move_counter) == moves:
            raise KeyboardInterrupt
        original_move(source, target)

    move_counter = count()
    original_move = Location.move_to
    monkeypatch.setattr(Location, "move_to", move_or_interrupt)
    with pytest.raises(KeyboardInterrupt):
        opened().send(make_events(spark, 2))
    opened().send(make_events(spark, 2))
    assert read_sent_ids(opened()) == [0, 1]
