"""Readers for saved billing service response pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from opstally.sources.tables import SCHEMAS, read_table

_LAYOUTS = "account|organization|service_account|dimension|account_list"
_RESPONSE_PATH_PATTERN = rf"/({_LAYOUTS})/([^/]+)/(\d+)/(\d+)\.json\z"


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory tree of JSON files with the ``cost_pages`` schema.

    A file named ``<layout>/<account_id>/<fetch_id>/<page_no>.json`` holds one raw response, and its
    modification time is used as ``fetched_at``. All other files are parsed as JSON Lines with the
    table's columns. Malformed records are returned with nulls and quarantined by the jobs.
    """
    path = col("_metadata.file_path")
    is_response = path.rlike(_RESPONSE_PATH_PATTERN)
    records = spark.read.schema(SCHEMAS["cost_pages"]).option("timeZone", "UTC")
    records = records.json(folder, recursiveFileLookup=True).filter(~is_response)

    layout, account_id, fetch_id, page_no = (
        regexp_extract(path, _RESPONSE_PATH_PATTERN, group) for group in (1, 2, 3, 4)
    )
    responses = (
        spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
        .filter(is_response)
        .select(
            fetch_id.try_cast("bigint").alias("fetch_id"),
            page_no.try_cast("int").alias("page_no"),
            col("_metadata.file_modification_time").alias("fetched_at"),
            layout.alias("layout"),
            account_id.alias("account_id"),
            col("value").alias("body"),
        )
    )
    return records.unionByName(responses)


def read_pages(
    spark: SparkSession, data_dir: str, json_folder: str | None = None
) -> DataFrame:
    """Read pages from ``json_folder`` if given, otherwise from the ``cost_pages`` table."""
    if json_folder:
        return read_page_files(spark, json_folder)
    return read_table(spark, data_dir, "cost_pages")
