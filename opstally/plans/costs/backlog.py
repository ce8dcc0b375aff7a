"""Batch jobs that process the backlog of cost report requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opstally.operators import report_requests
from opstally.plans.costs.inputs import read_ledger
from opstally.sinks.tables import save_table
from opstally.sources.tables import filter_by_kind, read_table


def report_date_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and validate request dates, applying defaults and flagging spans over twelve months."""
    return report_requests.with_span(_read_date_ranges(spark, data_dir)).drop("scope")


def requested_cost_reports(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute the summary metrics and output folder for each valid report request.

    Writes the ``figures`` and ``quarantine`` tables and returns ``figures``.
    """
    date_ranges = _read_date_ranges(spark, data_dir)
    ledger = read_ledger(spark, data_dir)
    metrics = report_requests.answer_report_requests(
        date_ranges.filter("status = 'ok'"), ledger
    )
    rejected = date_ranges.filter("status != 'ok'").withColumnRenamed(
        "status", "reason"
    )
    return save_table(metrics, output, "figures", quarantine=rejected)


def _read_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = filter_by_kind(read_table(spark, data_dir, "job_requests"), "report")
    return report_requests.clean_date_ranges(requests)
