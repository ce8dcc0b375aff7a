"""Ledger storage, partitioned by usage month so that reports can prune to their window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from opstally.functions.dates import timestamp_literal, month_label
from opstally.runtime import new_scratch_path, write_parquet
from opstally.sources.tables import SCHEMAS, read_table
from opstally.storage import Location


def read_stored_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ledger stored under ``folder``, including the ``usage_month`` partition column."""
    schema = f"{SCHEMAS['cost_ledger']}, usage_month string"
    return spark.read.schema(schema).parquet(f"{folder}/ledger")


def append_billing_lines(
    billing_lines: DataFrame,
    folder: str,
    delivered_from: str | None = None,
    delivered_before: str | None = None,
) -> None:
    """Append the lines delivered in a time range to the stored ledger, partitioned by usage month.

    Lines have no ID and identical lines are separate charges, so only missing occurrences are
    appended. Loads are therefore idempotent and may be interrupted, overlap or run in any order.
    """
    in_range = lit(True)
    if delivered_from:
        in_range &= col("delivered_at") >= timestamp_literal(delivered_from)
    if delivered_before:
        in_range &= col("delivered_at") < timestamp_literal(delivered_before)
    spark = billing_lines.sparkSession
    new_lines = billing_lines.filter(in_range)
    if Location(spark, f"{folder}/ledger").exists():
        existing_lines = (
            read_stored_ledger(spark, folder)
            .filter(in_range)
            .select(billing_lines.columns)
        )
        if not existing_lines.isEmpty():
            new_lines = new_lines.exceptAll(existing_lines)
    # Skip repartitioning: each task writes the few months it holds, so large months cause no skew.
    lines_with_month = new_lines.withColumn("usage_month", month_label("usage_date"))
    write_parquet(lines_with_month, f"{folder}/ledger", ["usage_month"], append=True)


def ledger_month_load(
    spark: SparkSession,
    data_dir: str,
    *,
    delivered_from: str | None = None,
    delivered_before: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load lines delivered in a time range into the stored ledger and return its monthly totals."""
    folder = output or new_scratch_path(spark, "ledger")
    append_billing_lines(
        read_table(spark, data_dir, "cost_ledger"),
        folder,
        delivered_from,
        delivered_before,
    )
    grouped_by_month = read_stored_ledger(spark, folder).groupBy(
        col("usage_month").alias("month")
    )
    return grouped_by_month.agg(
        count("*").alias("line_count"),
        count_distinct("account_id").alias("account_count"),
        F.sum("amortized_cost").alias("amortized_cost"),
        F.sum("unblended_cost").alias("unblended_cost"),
        F.max("delivered_at").alias("last_delivered_at"),
    )
