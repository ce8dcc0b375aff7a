from itertools import count
from pathlib import Path
from threading import Barrier

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from opstally.runtime import run_together
from opstally.sinks import store as store_module
from opstally.sinks.key_ranges import ROWS_PER_FILE_CONF, Table
from opstally.sinks.store import TableStore
from opstally.storage import Location
from tests.support import (
    list_visible_files,
    session_settings,
    collect_tuples,
    unreadable,
)

LOG_TABLE = Table("log", "id string, value bigint")
STATE_TABLE = Table("state", "id string, value int", key=("id",))


@pytest.fixture
def store(spark, output):
    return TableStore(spark, output)


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.sql(
        f"FROM VALUES {', '.join(map(str, pairs))} AS t(id, value)"
    )


def read_raw_rows(store, table):
    stored = store.spark.read.parquet(f"{store.folder}/{table.name}")
    return sorted(map(tuple, stored.select("id", "value").collect()))


def test_a_new_store_is_empty(store):
    assert store.read(STATE_TABLE).collect() == [] and not store.holds(STATE_TABLE)


def test_rows_add_up_or_replace_their_keys_for_any_reader(store, rows):
    first = rows(("01", 1), ("01", 2), ("02", 3)).coalesce(1)
    second = rows(("01", 4))
    store.upsert({LOG_TABLE: first, STATE_TABLE: first})
    store.upsert({LOG_TABLE: second, STATE_TABLE: second.select("value", "id")})
    assert read_raw_rows(store, LOG_TABLE) == [
        ("01", 1),
        ("01", 2),
        ("01", 4),
        ("02", 3),
    ]
    assert read_raw_rows(store, STATE_TABLE) == [("01", 4), ("02", 3)]
    assert collect_tuples(store.read(STATE_TABLE)) == {("01", 4), ("02", 3)}
    assert collect_tuples(store.read(STATE_TABLE, keys=second.select("id"))) == {
        ("01", 4)
    }


def test_null_is_a_key_and_no_rows_change_nothing(store, rows):
    for value in 1, 2:
        store.upsert(
            {STATE_TABLE: rows(("", value), (str(value), value)).replace("", None)}
        )
    store.upsert({STATE_TABLE: rows(("1", 9)).limit(0)})
    assert collect_tuples(store.read(STATE_TABLE)) == {(None, 2), ("1", 1), ("2", 2)}


def test_a_failed_upsert_changes_no_table(store, rows):
    store.upsert({STATE_TABLE: rows(("a", 1))})
    failing = rows(("a", 2)).withColumn("value", raise_error("disk full").cast("int"))
    with pytest.raises((PySparkException, Py4JJavaError), match="disk full"):
        store.upsert({STATE_TABLE: rows(("a", 2)), LOG_TABLE: failing})
    assert collect_tuples(store.read(STATE_TABLE)) == {("a", 1)} and not store.holds(
        LOG_TABLE
    )


def test_an_upsert_that_was_overtaken_is_refused(store, rows, monkeypatch):
    def write_and_be_overtaken(spark, writes):
        monkeypatch.undo()
        run_together(spark, writes)
        store.upsert({STATE_TABLE: rows(("a", 2))})

    monkeypatch.setattr(store_module, "run_together", write_and_be_overtaken)
    with pytest.raises(RuntimeError, match="Another run"):
        store.upsert({STATE_TABLE: rows(("a", 1))})
    assert collect_tuples(store.read(STATE_TABLE)) == {("a", 2)}


@pytest.mark.parametrize("moves", range(6))
def test_after_a_stop_at_any_move_the_tables_agree(
    spark, store, rows, monkeypatch, moves
):
    def move_or_stop(source, target):
        if next(made) == moves:
            raise KeyboardInterrupt
        move(source, target)

    first = rows(("a", 1), ("b", 1)).coalesce(1)
    made = count()
    move = Location.move_to
    store.upsert({LOG_TABLE: first, STATE_TABLE: first})
    monkeypatch.setattr(Location, "move_to", move_or_stop)
    with pytest.raises(KeyboardInterrupt):
        store.upsert({LOG_TABLE: rows(("a", 2)), STATE_TABLE: rows(("a", 2))})

    reopened = TableStore(spark, store.folder)
    assert read_raw_rows(reopened, STATE_TABLE) == [("a", 2 if moves else 1), ("b", 1)]
    assert len(read_raw_rows(reopened, LOG_TABLE)) == (3 if moves else 2)


def test_only_files_with_a_changed_key_are_replaced_and_none_is_deleted(
    spark, store, rows
):
    store.upsert({STATE_TABLE: rows(("a", 1), ("z", 1)).coalesce(1)})
    untouched = set(store.read(STATE_TABLE).inputFiles())
    for value in 1, 2:
        store.upsert({STATE_TABLE: rows(("b", value))})
    assert untouched < set(store.read(STATE_TABLE).inputFiles())
    (kept,) = Path(store.folder).glob("_replaced/*/state/old")
    assert collect_tuples(spark.read.parquet(str(kept)), "id", "value") == {("b", 1)}


def test_files_outside_the_bounds_of_the_keys_are_skipped(spark, store, rows):
    for value in 10, 20, 30:
        store.upsert({LOG_TABLE: rows(("a", value), ("b", value + 1)).coalesce(1)})
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        found = store.read(LOG_TABLE, keys=spark.sql("SELECT 21L AS value"))
        assert found.collect() == [("b", 21)]
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 2


@pytest.mark.parametrize("position", [None, "bigint(id)"])
def test_ranges_split_as_a_table_grows_and_one_key_costs_one_bounded_file(
    spark, store, position
):
    table = Table("state", STATE_TABLE.schema, key=("id",), position=position)

    def numbers(start, end, step, value):
        return spark.range(start, end, step).selectExpr(
            "string(id) AS id", f"{value} AS value"
        )

    with session_settings(spark, {ROWS_PER_FILE_CONF: "40"}):
        store.upsert({table: numbers(-100, 500, 6, 1)})
        first_ranges = {file.parent for file in list_visible_files(store.folder)}
        store.upsert({table: numbers(0, 700, 1, 2)})
        files = list_visible_files(store.folder)
        assert len({file.parent for file in files}) > 2 * len(first_ranges)
        assert max(pq.read_metadata(file).num_rows for file in files) <= 40

        (own,) = [
            file for file in files if "123" in pq.read_table(file)["id"].to_pylist()
        ]
        with unreadable(file for file in files if file.parent != own.parent):
            changed = numbers(123, 124, 1, 3)
            assert collect_tuples(store.read(table, keys=changed.select("id"))) == {
                ("123", 2)
            }
            store.upsert({table: changed})
    assert files - list_visible_files(store.folder) == {own}
    expected = (
        dict.fromkeys(range(-100, 500, 6), 1) | dict.fromkeys(range(700), 2) | {123: 3}
    )
    assert read_raw_rows(store, table) == sorted(
        (str(key), n) for key, n in expected.items()
    )


def test_keys_without_a_new_row_are_removed_and_an_emptied_table_stays_readable(
    store, rows
):
    store.upsert({STATE_TABLE: rows(("a", 1), ("b", 1))})
    store.upsert(
        {STATE_TABLE: rows(("a", 2))}, keys={STATE_TABLE: rows(("a", 0), ("b", 0))}
    )
    assert read_raw_rows(store, STATE_TABLE) == [("a", 2)]
    store.upsert(
        {STATE_TABLE: rows(("a", 2)).limit(0)}, keys={STATE_TABLE: rows(("a", 0))}
    )
    assert read_raw_rows(store, STATE_TABLE) == []


def test_a_table_of_another_layout_is_refused(store, rows):
    rows(("a", 1)).write.parquet(f"{store.folder}/{STATE_TABLE.name}")
    with pytest.raises(ValueError, match="only folders of keys"):
        store.upsert({STATE_TABLE: rows(("a", 2))})


def test_a_stretch_of_keys_opens_only_its_own_ranges(spark, store):
    table = Table("state", "id bigint", key=("id",), position="id")
    with session_settings(spark, {ROWS_PER_FILE_CONF: "10"}):
        store.upsert({table: spark.range(400)})
    found = {
        row.id for row in store.read_between(table, spark.range(200, 221, 20)).collect()
    }
    assert set(range(200, 221)) <= found <= set(range(140, 280))
    assert store.read_between(table, spark.range(0)).isEmpty()


def test_files_are_swapped_side_by_side_and_the_old_leave_first(
    spark, store, monkeypatch
):
    def move_in_company(source, target):
        if "day=" in str(target):
            company.wait()
            leaving.append("/old/" in str(target))
        move(source, target)

    table = Table("state", "id bigint, day date", key=("id", "day"), partition="day")
    days = spark.range(4).selectExpr("id", "date_from_unix_date(int(id)) AS day")
    company = Barrier(4, timeout=30)
    leaving = []
    move = Location.move_to
    store.upsert({table: days})
    monkeypatch.setattr(Location, "move_to", move_in_company)
    store.upsert({table: days})
    assert leaving == [True] * 4 + [False] * 4 and store.read(table).count() == 4
