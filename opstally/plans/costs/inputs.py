"""Shared input readers and output formatting for billing ledger jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from opstally.functions.dates import month_label
from opstally.operators import costs
from opstally.periods import ReportWindow
from opstally.plans.costs.ledger import read_stored_ledger
from opstally.runtime import materialize
from opstally.sources.tables import read_table

LEDGER_PATH_CONF = "spark.opstally.storedLedger"


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all billing lines from the path in ``LEDGER_PATH_CONF``, or ``cost_ledger`` if unset."""
    folder = spark.conf.get(LEDGER_PATH_CONF, None)
    if folder:
        return read_stored_ledger(spark, folder)
    return read_table(spark, data_dir, "cost_ledger")


def read_billing_lines(
    spark: SparkSession, data_dir: str, window: ReportWindow
) -> DataFrame:
    """Read the billing lines within a report window."""
    return costs.filter_by_window(read_ledger(spark, data_dir), window)


def read_monthly_costs(
    spark: SparkSession,
    data_dir: str,
    window: ReportWindow,
    *by: str,
    cost: str | None = None,
) -> DataFrame:
    """Read a window's monthly service costs. ``cost`` selects the measure to alias as ``cost``."""
    monthly_costs = costs.monthly_costs(read_ledger(spark, data_dir), window, by)
    return (
        monthly_costs.selectExpr(*by, "period", "service", f"{cost} AS cost")
        if cost
        else monthly_costs
    )


def materialize_monthly_costs(
    spark: SparkSession, data_dir: str, window: ReportWindow, account_id: str | None
) -> tuple[DataFrame, DataFrame]:
    """Compute monthly costs for the organization and for one or all accounts in one ledger scan."""
    ledger = read_ledger(spark, data_dir)
    if account_id:
        # Other accounts only contribute to totals, so null their IDs to combine them pre-shuffle.
        account_id_or_null = when(col("account_id") == account_id, account_id)
        ledger = ledger.withColumn("account_id", account_id_or_null)
    monthly_costs = materialize(
        costs.monthly_costs(ledger, window, ["account_id"]), "cells"
    )
    return costs.roll_up(monthly_costs), costs.filter_by_account(
        monthly_costs, account_id
    )


def format_period_as_month(df: DataFrame) -> DataFrame:
    """Replace ``period`` with a ``month`` string such as ``2025-04``, preserving column order."""
    return df.withColumn("period", month_label("period")).withColumnRenamed(
        "period", "month"
    )
