"""Incrementally load tables from incoming pages and audit the pages for completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, rank

from opstally.operators import costs, pages
from opstally.operators.joins import skew_join
from opstally.operators.pages import PAGE_KEY
from opstally.runtime import materialize
from opstally.sinks.key_ranges import Table
from opstally.sinks.store import TableStore
from opstally.sources.pages import read_pages
from opstally.sources.tables import SCHEMAS

DIRECTORY_TABLE = Table(
    "directory",
    """layout string, account_id string, account_name string, payer_id string, fetch_id bigint,
       page_no int, position int, first_seen timestamp""",
    key=("layout", "account_id"),
    position="xxhash64(account_id)",
)
_PAGE_KEY_OPTIONS = {"key": tuple(PAGE_KEY), "position": "fetch_id"}
LOADED_PAGES_TABLE = Table(
    "loaded_pages", "fetch_id bigint, page_no int", **_PAGE_KEY_OPTIONS
)
QUARANTINE_TABLE = Table(
    "quarantine", "fetch_id bigint, page_no int, reason string", **_PAGE_KEY_OPTIONS
)
MONTHLY_COSTS_TABLE = Table(
    "monthly_costs",
    """account_id string, period date, service string, amortized_cost decimal(38,10),
       refund decimal(38,10), fetch_id bigint""",
    key=("account_id", "period"),
    partition="period",
    position="xxhash64(account_id)",
    rows_per_key=40,
)
APPLIED_FETCHES_TABLE = Table(
    "applied_fetches", "fetch_id bigint", ("fetch_id",), position="fetch_id"
)
DEFERRED_PAGES_TABLE = Table(
    "set_aside", f"{SCHEMAS['cost_pages']}, reason string", **_PAGE_KEY_OPTIONS
)


def page_chain_audit(
    spark: SparkSession, data_dir: str, *, json_folder: str | None = None
) -> DataFrame:
    """Audit fetches for missing or unparseable pages before their totals are used."""
    audit = pages.parse_and_materialize(
        read_pages(spark, data_dir, json_folder), pages.audit_fetches
    )
    return audit.drop("first_page")


def load_directory(all_pages: DataFrame, store: TableStore) -> None:
    """Upsert accounts from listing pages not yet loaded, and quarantine unparseable pages."""
    listing_pages = pages.deduplicate_pages(all_pages, "dimension", "account_list")
    loaded_pages = store.read(LOADED_PAGES_TABLE, keys=listing_pages.select(PAGE_KEY))
    new_pages = listing_pages.join(loaded_pages, PAGE_KEY, "left_anti")
    entries = pages.parse_and_materialize(new_pages, pages.directory_entries)
    valid_entries = entries.filter("problem IS NULL").drop("problem")
    existing_entries = store.read(
        DIRECTORY_TABLE, keys=valid_entries.select(*DIRECTORY_TABLE.key)
    )
    latest_entries = pages.get_latest_entries(
        valid_entries.unionByName(existing_entries)
    ).select(existing_entries.columns)
    rejected_pages = entries.filter("problem IS NOT NULL").selectExpr(
        *PAGE_KEY, "problem AS reason"
    )
    quarantined_pages = store.read(
        QUARANTINE_TABLE, keys=rejected_pages.select(PAGE_KEY)
    )
    # Skip unchanged rows (e.g. after a late-arriving older listing) to avoid rewriting their files.
    store.upsert(
        {
            DIRECTORY_TABLE: latest_entries.subtract(existing_entries),
            LOADED_PAGES_TABLE: valid_entries.select(PAGE_KEY).distinct(),
            QUARANTINE_TABLE: rejected_pages.subtract(quarantined_pages),
        }
    )


def account_directory_load(
    spark: SparkSession,
    data_dir: str,
    *,
    json_folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Update the account directory from listing pages of both layouts, in any arrival order."""
    store = TableStore(spark, output)
    load_directory(read_pages(spark, data_dir, json_folder), store)
    return store.read(DIRECTORY_TABLE).drop("page_no", "position")


def refresh_costs(all_pages: DataFrame, store: TableStore) -> None:
    """Upsert costs from new, complete fetches, keeping the latest fetch per account and month.

    Pages of an incomplete fetch are deferred until the remaining pages arrive in a later run.
    """
    incoming_pages = pages.deduplicate_pages(
        _filter_unapplied_pages(all_pages, store), "account"
    )
    deferred_pages = store.read(
        DEFERRED_PAGES_TABLE, keys=incoming_pages.select("fetch_id")
    )
    deferred_pages = deferred_pages.join(incoming_pages, PAGE_KEY, "left_anti").drop(
        "reason"
    )
    parsed_pages = pages.parse_and_materialize(
        incoming_pages.unionByName(deferred_pages)
    )
    validation_results = materialize(
        pages.validate_refreshes(parsed_pages), "fetch-verdicts"
    )
    validated_pages = skew_join(
        parsed_pages, validation_results, ["fetch_id"], spread=["page_no"]
    ).withColumn("reason", coalesce("reason", "problem"))
    incoming_costs = pages.extract_whole_month_costs(
        validated_pages.filter("reason IS NULL")
    )
    store.upsert(
        {
            MONTHLY_COSTS_TABLE: _get_latest_account_months(incoming_costs, store),
            APPLIED_FETCHES_TABLE: validation_results.filter("reason IS NULL").select(
                "fetch_id"
            ),
            DEFERRED_PAGES_TABLE: validated_pages.filter("reason IS NOT NULL").drop(
                "response", "problem"
            ),
        }
    )


def read_pending_pages(store: TableStore) -> DataFrame:
    """Return deferred pages whose fetch is still incomplete, with the deferral ``reason``."""
    return _filter_unapplied_pages(store.read(DEFERRED_PAGES_TABLE), store)


def _filter_unapplied_pages(input_pages: DataFrame, store: TableStore) -> DataFrame:
    applied_fetches = store.read(
        APPLIED_FETCHES_TABLE, keys=input_pages.select("fetch_id")
    )
    return skew_join(
        input_pages, applied_fetches, ["fetch_id"], spread=["page_no"], how="left_anti"
    )


def _get_latest_account_months(
    incoming_costs: DataFrame, store: TableStore
) -> DataFrame:
    """Return the latest fetch's rows per account and month, if newer than any stored rows."""
    key_columns = list(MONTHLY_COSTS_TABLE.key)
    # Filtering on the rank lets Spark drop a high-volume account's older fetches before the shuffle.
    recency_rank = rank().over(
        Window.partitionBy(key_columns).orderBy(desc("fetch_id"))
    )
    latest_costs = (
        incoming_costs.withColumn("recency", recency_rank)
        .filter("recency = 1")
        .drop("recency")
    )
    existing_by_key = store.read(
        MONTHLY_COSTS_TABLE, keys=latest_costs.select(key_columns)
    ).groupBy(key_columns)
    joined_costs = latest_costs.join(
        existing_by_key.agg(F.max("fetch_id").alias("stored_id")), key_columns, "left"
    )
    updates = joined_costs.filter("stored_id IS NULL OR fetch_id > stored_id")
    return costs.with_refund(updates.drop("stored_id"))


def scheduled_cost_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    json_folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Refresh monthly account costs from overlapping fetches that restate earlier months."""
    store = TableStore(spark, output)
    refresh_costs(read_pages(spark, data_dir, json_folder), store)
    return store.read(MONTHLY_COSTS_TABLE)
