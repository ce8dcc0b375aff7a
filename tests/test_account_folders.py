"""Tests for the I/O overhead and correctness of account-partitioned writes."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from opstally.plans.costs import reports
from opstally.sinks import tables as sink
from tests.support import (
    capture_executed_plans,
    make_billing_line,
    list_visible_files,
    session_settings,
)

LINES = [
    make_billing_line(account, "2024-11-05", "compute", 100)
    for account in ("01", "02", "03")
]
SMALL_BATCH_CONFIG = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}


def make_account_rows(spark, count=100):
    return spark.range(count).selectExpr(
        "array('01', '1', '', '../x', 'é')[id % 5] AS account_id",
        "id",
        "if(id % 3 = 0, NULL, 'ü' || id) AS `long name`",
        "CAST(id / -7 AS decimal(38,10)) AS cost",
        "DATE '2025-01-01' + int(id) AS day",
    )


def read_partition_files(table_dir):
    files = sorted(list_visible_files(table_dir))
    return [(file.parent.name, pq.ParquetFile(file).read()) for file in files]


def test_charted_reports_bypass_hadoop_writer_for_account_files(spark, tables, output):
    data_dir = tables(cost_ledger=LINES)
    plans = capture_executed_plans(
        spark, lambda: reports.charted_cost_reports(spark, data_dir, output=output)
    )
    assert not any(
        "InsertIntoHadoopFs" in plan and "/accounts/" in plan for plan in plans
    )
    assert sorted(
        file.parts[-3:-1] for file in list_visible_files(f"{output}/accounts")
    ) == [
        (table, f"account={account}")
        for table in ("chart", "details", "headline")
        for account in ("01", "02", "03")
    ]


def test_only_returned_tables_trigger_file_listing(spark, tables, monkeypatch):
    listed_tables = []
    original_read_back = sink.read_back

    def spy_read_back(folder, df):
        listed_tables.append(Path(folder).name)
        return original_read_back(folder, df)

    monkeypatch.setattr(sink, "read_back", spy_read_back)
    reports.charted_cost_reports(spark, tables(cost_ledger=LINES))
    assert listed_tables == ["chart", "chart"]


def test_each_account_partition_contains_exactly_one_file(spark, tables, output):
    reports.account_cost_reports(
        spark, tables(cost_ledger=LINES), output=output, csv=True
    )
    partition_dirs = Path(output).rglob("account=*")
    assert [len(list(partition_dir.iterdir())) for partition_dir in partition_dirs] == [
        1
    ] * 6


@pytest.mark.parametrize("count", [0, 100])
def test_single_and_multi_table_writes_produce_same_files(spark, output, count):
    df = sink.repartition_by_account(make_account_rows(spark, count), "cost")
    with session_settings(spark, SMALL_BATCH_CONFIG):
        (single_table_df,) = sink.save_tables(output, {"alone": df})
        multi_table_df, _ = sink.save_tables(output, {"a b%20": df, "other": df})
    assert read_partition_files(f"{output}/a b%20") == read_partition_files(
        f"{output}/alone"
    )
    assert (
        multi_table_df.orderBy("id").collect()
        == single_table_df.orderBy("id").collect()
    )
    assert multi_table_df.count() == count


def test_task_retry_after_partial_write_does_not_duplicate_rows(spark, output):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost the disk")

    df = spark.range(200_000).selectExpr("string(id % 40) AS account_id", "id")
    df = sink.repartition_by_account(df, "id")
    flaky_df = df.mapInArrow(fail_first_attempt, df.schema)
    retried_df, _ = sink.save_tables(output, {"retried": flaky_df, "other": df})
    assert sorted(retried_df.toArrow()["id"].to_pylist()) == list(range(200_000))
    assert len(list_visible_files(f"{output}/retried")) == 40


def test_unsorted_accounts_raise_instead_of_losing_rows(spark, output):
    df = spark.range(0, 6, 1, 1).selectExpr("string(id % 2) AS account", "id")
    with pytest.raises(PythonException, match="not sorted by account"):
        sink.save_tables(output, {"one": df, "other": df})
    assert not list(Path(output).iterdir())
