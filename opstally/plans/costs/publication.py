"""Publish cost reports to an object store as single files that consumers can fetch by key."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    substring_index,
)

from opstally.functions import money
from opstally.operators import pivots
from opstally.operators.costs import ORGANIZATION_SCOPE
from opstally.periods import DEFAULT_END, DEFAULT_START, ReportWindow
from opstally.plans.costs.inputs import materialize_monthly_costs
from opstally.plans.costs.reports import (
    CHART_TABLES,
    build_account_details,
    build_tables_with_charts,
    build_organization_tables,
)
from opstally.runtime import materialize, new_scratch_path
from opstally.sinks.publishing import check_writable, publish_files
from opstally.sinks.tables import (
    ACCOUNT_PARTITION_COLUMN,
    read_back,
    staging_folder,
    write_tables,
)
from opstally.sources.tables import read_table
from opstally.sources.trees import list_folders
from opstally.storage import Location

# Prevents name collisions between account and organization tables in the staging folder.
_ACCOUNT_TABLE_PREFIX = "accounts-"


def publish_cost_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    destination: str | None = None,
    prefix: str = "cost-reports",
    account_id: str | None = None,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    csv: bool = False,
    charts: bool = False,
) -> DataFrame:
    """Publish the organization and account reports under an object store prefix.

    A table's key is ``<prefix>/<scope>/<year>/<month>/<table>_<start>_to_<end>.parquet``. The
    destination is checked for write access before any other work. The returned manifest has one
    row per table, is computed from the written files, and is returned only after all of them are
    published. With ``charts``, each report also includes ``chart`` and ``headline`` tables;
    otherwise, any published by an earlier run are removed.
    """
    if destination is None:
        destination = new_scratch_path(spark, "published")
        Location(spark, destination).create_folder()
    check_writable(spark, destination)
    window = ReportWindow.parse(start, end)
    org_costs, account_costs = materialize_monthly_costs(
        spark, data_dir, window, account_id
    )
    account_directory = read_table(spark, data_dir, "linked_accounts")
    if charts:
        tables, account_tables = build_tables_with_charts(
            org_costs, account_costs, account_directory, window
        )
    else:
        tables = build_organization_tables(org_costs, window)
        account_tables = {
            "details": build_account_details(account_costs, account_directory, window)
        }
    tables |= {
        f"{_ACCOUNT_TABLE_PREFIX}{name}": df for name, df in account_tables.items()
    }

    prefix = prefix.strip("/")
    root = f"{destination}/{prefix}"
    with staging_folder(spark, root) as staging_path:
        write_tables(staging_path, tables, csv)
        file_stats = [
            _collect_file_stats(
                read_back(f"{staging_path}/{folder}", df), folder, window
            )
            for folder, df in tables.items()
        ]
        manifest = materialize(
            functools.reduce(DataFrame.unionByName, file_stats), "listing"
        )
        publish_files(
            root, _plan_file_moves(manifest, root, staging_path, window, account_id)
        )

    prefix_parts = [lit(prefix)] if prefix else []
    scope_window = Window.partitionBy(
        "scope", col("folder").startswith(_ACCOUNT_TABLE_PREFIX)
    )
    return manifest.select(
        "scope",
        "table_name",
        F.max("account_name").over(scope_window).alias("account_name"),
        concat_ws("/", *prefix_parts, _scope_path_segment(window)).alias("key_prefix"),
        "row_count",
        "amortized_total",
        concat_ws("/", *prefix_parts, _key(window, lit("parquet"))).alias("location"),
    )


def _scope_path_segment(window: ReportWindow) -> Column:
    """Build ``<scope>/<year>/<month>``, hashing any scope that is not a valid path segment."""
    segment = "if(scope IN ('', '.', '..') OR contains(scope, '/'), '~' || sha1(scope), scope)"
    return expr(f"{segment} || '/{window.filing_folder}'")


def _key(window: ReportWindow, extension: Column) -> Column:
    file_name = concat("table_name", lit(f"_{window.label}."), extension)
    return concat_ws("/", _scope_path_segment(window), file_name)


def _row_cost_expressions(window: ReportWindow) -> dict[str, Column]:
    """Map each table name to an expression for a row's contribution to its amortized total."""
    monthly_amounts = array_compact(array(*map(pivots.month_column, window.months)))
    return {
        "details": col("amortized_cost"),
        "service_details": col("amortized_cost"),
        "service_summary": expr("if(is_total, 0, amortized_cost)"),
        "monthly_breakdown": money.sum_amount_array(monthly_amounts),
        "chart": expr("if(kind = 'total', cost, 0)"),
        "headline": lit(None).cast(money.AMOUNT_TYPE),
    }


def _collect_file_stats(
    staged_table: DataFrame, folder: str, window: ReportWindow
) -> DataFrame:
    """Return the row count, amortized total and staging ``folder`` for each file of a table."""
    table_name = folder.removeprefix(_ACCOUNT_TABLE_PREFIX)
    row_cost = _row_cost_expressions(window)[table_name]
    if ACCOUNT_PARTITION_COLUMN in staged_table.columns:
        partition_path_expr = (
            f"'{folder}/{ACCOUNT_PARTITION_COLUMN}=' || {ACCOUNT_PARTITION_COLUMN}"
        )
        scope_exprs = ["account_id AS scope", f"{partition_path_expr} AS folder"]
    else:
        scope_exprs = [f"'{ORGANIZATION_SCOPE}' AS scope", f"'{folder}' AS folder"]
    if "account_name" not in staged_table.columns:
        staged_table = staged_table.withColumn("account_name", lit(None).cast("string"))
    return (
        staged_table.drop("scope")
        .selectExpr("*", *scope_exprs)
        .groupBy("scope", "account_name", "folder", lit(table_name).alias("table_name"))
        .agg(count("*").alias("row_count"), F.sum(row_cost).alias("amortized_total"))
    )


def _plan_file_moves(
    manifest: DataFrame,
    root: str,
    staging_path: str,
    window: ReportWindow,
    account_id: str | None,
) -> DataFrame:
    """List each target ``path`` to write or remove, with its staged ``source`` file, if any."""
    spark = manifest.sparkSession
    parquet_and_csv_expr = (
        "explode(array(folder, regexp_replace(folder, '^[^/]+', '$0.csv')))"
    )
    staged_folders = manifest.withColumn(
        "folder", expr(parquet_and_csv_expr)
    ).withColumn(
        "folder", concat_ws("/", lit(staging_path.removeprefix(f"{root}/")), "folder")
    )
    part_files = list_folders(
        spark, root, staged_folders.selectExpr("folder AS path"), "part-*"
    ).selectExpr("path AS source", "regexp_replace(path, '/[^/]*$', '') AS folder")
    moves = part_files.join(staged_folders, "folder").select(
        "source", _key(window, substring_index("source", ".", -1)).alias("path")
    )
    if account_id:
        scope_folders = spark.range(1).select(lit(account_id).alias("path"))
    else:
        scope_folders = list_folders(spark, root).filter("NOT is_file")
    target_paths = (
        scope_folders.selectExpr("path AS scope")
        .union(manifest.select("scope"))
        .withColumn("table_name", explode(lit(["details", *CHART_TABLES])))
        .union(manifest.select("scope", "table_name"))
        .withColumn("extension", explode(lit(["parquet", "csv"])))
        .select(_key(window, col("extension")).alias("path"))
    )
    return target_paths.distinct().join(moves, "path", "left")
