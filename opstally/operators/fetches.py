"""Deduplication digests, account name lookup and reconciliation across a payer's saved fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    desc,
    expr,
    isnull,
    max_by,
    rank,
    struct,
    when,
    xxhash64,
)

from opstally.functions import money
from opstally.operators import pages
from opstally.operators.joins import skew_join
from opstally.operators.ordering import with_running_totals

_PERIOD_KEYS = ["payer_id", "start_date", "end_date"]
# Column prefix for each layout in the reconciliation output.
_LAYOUT_TO_SIDE = {"organization": "organization", "service_account": "accounts"}


def compute_page_digests(pages_df: DataFrame) -> DataFrame:
    """Return each page's key, account and content ``digest`` without parsing the body."""
    digest = xxhash64("page_no", "layout", "account_id", isnull("body"), "body")
    return pages_df.select(*pages.PAGE_KEY, "account_id", digest.alias("digest"))


def compute_fetch_digests(digests: DataFrame, *extra_cols: str) -> DataFrame:
    """Combine digests and ``extra_cols`` into one ``digest`` per fetch, ignoring duplicates."""
    deduped = digests.select(
        "fetch_id", xxhash64("digest", *extra_cols).alias("digest")
    ).distinct()
    return deduped.groupBy("fetch_id").agg(bit_xor("digest").alias("digest"))


def find_next_listings(pages_df: DataFrame) -> DataFrame:
    """Map each service-by-account fetch to the ``listing_id`` of the payer's next listing, if any.

    Unreadable listings are not skipped, since a later one may have names from a different period.
    Fetches and listings are joined on the count of preceding listings, which avoids sorting all
    of a payer's rows in one task.
    """
    fetches = (
        pages_df.filter("layout IN ('service_account', 'account_list')").groupBy(
            "fetch_id", "layout"
        )
        # Wrap the payer in an array to make the join key null-safe.
        .agg(array(F.min("account_id")).alias("payer"))
    )
    is_listing = col("layout") == "account_list"
    listing_count = {"lists": is_listing.cast("long")}
    counted = with_running_totals(
        fetches, ["payer"], ["fetch_id", "layout"], listing_count
    )
    listings = counted.filter(is_listing).selectExpr(
        "payer", "lists - 1 AS lists", "fetch_id AS next_id"
    )
    joined = skew_join(
        counted.filter(~is_listing), listings, ["payer", "lists"], spread=["fetch_id"]
    )
    return joined.selectExpr("fetch_id", "next_id AS listing_id").filter(
        "listing_id IS NOT NULL"
    )


def with_listed_names(
    groups: DataFrame, listings: DataFrame, entries: DataFrame
) -> DataFrame:
    """Add ``account_name`` from the account's last entry in the fetch's listing, or use its ID."""
    account_names = (
        entries.filter("problem IS NULL")
        .groupBy(col("fetch_id").alias("listing_id"), "account_id")
        .agg(
            max_by("account_name", struct("page_no", "position")).alias("account_name")
        )
    )
    salt_cols = ["fetch_id", "page_no", "group_no"]
    with_listing = skew_join(groups, listings, ["fetch_id"], spread=salt_cols)
    enriched = skew_join(
        with_listing, account_names, ["listing_id", "account_id"], spread=salt_cols
    )
    account_name = coalesce("account_name", "account_id").alias("account_name")
    return enriched.select(*groups.columns, account_name)


def reconcile_fetches(service_costs: DataFrame) -> DataFrame:
    """Compare costs between the latest fetches of the two layouts, per payer, period and service.

    The status is ``unpaired`` if either layout has no fetch for the period, ``agrees`` if the
    costs differ by less than a cent, and ``differs`` otherwise.
    """
    recency = rank().over(
        Window.partitionBy(*_PERIOD_KEYS, "layout").orderBy(desc("fetch_id"))
    )
    # Filtering on the rank lets Spark drop older fetches before the shuffle.
    latest = service_costs.withColumn("recency", recency).filter("recency = 1")
    fetch_id_cols, cost_aggs = {}, []
    for layout, prefix in _LAYOUT_TO_SIDE.items():
        is_layout = col("layout") == layout
        layout_fetch_id = F.max(when(is_layout, col("fetch_id")))
        fetch_id_cols[f"{prefix}_fetch_id"] = layout_fetch_id.over(
            Window.partitionBy(_PERIOD_KEYS)
        )
        cost_aggs.append(money.sum_where(is_layout, "cost").alias(f"{prefix}_cost"))
    status_sql = """CASE WHEN organization_fetch_id IS NULL OR accounts_fetch_id IS NULL THEN 'unpaired'
                     WHEN abs(difference) < 0.01 THEN 'agrees' ELSE 'differs' END"""
    return (
        latest.withColumns(fetch_id_cols)
        .groupBy(*_PERIOD_KEYS, "service", *fetch_id_cols)
        .agg(*cost_aggs)
        .withColumn("difference", money.subtract("organization_cost", "accounts_cost"))
        .withColumn("status", expr(status_sql))
    )
