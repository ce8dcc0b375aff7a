"""Build report tables from saved pages, keyed by ``fetch_id``.

Invalid records go to a ``quarantine`` table with the rejection reason and their position in the
page. Pivot tables store a period-to-cost map because the periods vary between fetches.

Fetches with unchanged pages and account names are not parsed or written again. All other fetches
have their rows replaced across the job's tables in one upsert, and unaffected files are untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opstally.functions.basics import folder_name
from opstally.functions.dates import month_label
from opstally.functions.money import AMOUNT_TYPE
from opstally.operators import categories, charts, costs, fetches, kpis, pages, pivots
from opstally.operators.costs import MEASURES
from opstally.operators.joins import skew_join, semi_join
from opstally.plans.pages.filing import Tables, upsert_changed_fetches
from opstally.runtime import materialize, run_together
from opstally.sinks.tables import ACCOUNT_PARTITION_COLUMN
from opstally.sources.pages import read_pages

_FETCH_KEY = ["fetch_id"]
_FETCH_ACCOUNT_KEY = ["fetch_id", "account_id"]

_AMOUNTS_SCHEMA = ", ".join(f"{name} {AMOUNT_TYPE}" for name in [*MEASURES, "refund"])
_GROUP_SCHEMA = f"start_date date, end_date date, service string, {_AMOUNTS_SCHEMA}"
_ACCOUNT_DETAILS_SCHEMA = (
    f"fetch_id bigint, account_id string, account_name string, {_GROUP_SCHEMA}"
)
_SERVICE_DETAILS_SCHEMA = (
    f"fetch_id bigint, payer_id string, month string, {_GROUP_SCHEMA}"
)
_RAW_ROWS_SCHEMA = f"""fetch_id bigint, period date, account_id string, service string, category string,
    cost {AMOUNT_TYPE}, unit string"""
_OVERALL_CHART_SCHEMA = """fetch_id bigint, account_id string, period date, account_name string,
    rank bigint, cost decimal(38,10), month_label string, bar_label string"""


def account_reports_from_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    json_folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build cost reports from per-account fetches, with account names from the listing pages."""
    input_pages = pages.filter_by_layout(
        read_pages(spark, data_dir, json_folder), "account", "dimension"
    )
    entries = pages.parse_and_materialize(
        input_pages.filter("layout = 'dimension'"), pages.directory_entries
    )
    directory = pages.get_latest_entries(entries.filter("problem IS NULL"))

    def add_account_names(df: DataFrame) -> DataFrame:
        return costs.with_account_names(df, directory, spread=pages.PAGE_KEY).drop(
            "listed"
        )

    def build_tables(changed_pages: DataFrame) -> Tables:
        groups = pages.parse_and_materialize(
            pages.deduplicate_pages(changed_pages, "account"), pages.service_groups
        )
        valid_groups = _filter_valid_groups(groups).withColumnRenamed(
            "page_account_id", "account_id"
        )
        details = add_account_names(valid_groups).withColumn(
            ACCOUNT_PARTITION_COLUMN, folder_name("account_id")
        )
        return {
            "details": costs.with_refund(details),
            "quarantine": _get_rejected_records(groups, entries),
        }

    digests = fetches.compute_fetch_digests(
        add_account_names(fetches.compute_page_digests(input_pages)), "account_name"
    )
    output_dir = output and f"{output}/account"
    return upsert_changed_fetches(
        input_pages,
        digests,
        build_tables,
        output_dir,
        "details",
        _ACCOUNT_DETAILS_SCHEMA,
    )


def org_reports_from_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    json_folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build details, a service summary and a monthly breakdown for each organization-wide fetch.

    Returns the stored ``service_details`` rows.
    """
    layout = "organization"
    group_keys = ["fetch_id", "payer_id"]
    input_pages = pages.filter_by_layout(
        read_pages(spark, data_dir, json_folder), layout
    )

    def build_tables(changed_pages: DataFrame) -> Tables:
        groups = pages.parse_and_materialize(
            pages.deduplicate_pages(changed_pages, layout), pages.service_groups
        )
        valid_groups = _filter_valid_groups(groups).withColumnRenamed(
            "page_account_id", "payer_id"
        )
        details = valid_groups.withColumn("month", month_label("start_date"))
        monthly_costs = details.selectExpr(
            *group_keys, "service", "month AS period", "amortized_cost AS cost"
        )
        return {
            "service_details": costs.with_refund(details),
            "service_summary": costs.ranked_service_summary(details, group_keys),
            "monthly_breakdown": pivots.cost_by_period(
                monthly_costs, [*group_keys, "service"]
            ),
            "quarantine": _get_rejected_records(groups),
        }

    digests = fetches.compute_fetch_digests(fetches.compute_page_digests(input_pages))
    output_dir = output and f"{output}/{layout}"
    return upsert_changed_fetches(
        input_pages,
        digests,
        build_tables,
        output_dir,
        "service_details",
        _SERVICE_DETAILS_SCHEMA,
    )


def dashboard_rows_from_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    json_folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build raw dashboard rows from service-by-account fetches, ranking top services per fetch."""
    input_pages = pages.filter_by_layout(
        read_pages(spark, data_dir, json_folder), "service_account"
    )

    def build_tables(changed_pages: DataFrame) -> Tables:
        groups = _parse_service_account_groups(changed_pages)
        categorized_costs = categories.bucket_services(
            _filter_valid_groups(groups), by=_FETCH_KEY
        )
        return {
            "raw_data": categorized_costs,
            "quarantine": _get_rejected_records(groups),
        }

    digests = fetches.compute_fetch_digests(fetches.compute_page_digests(input_pages))
    output_dir = output and f"{output}/service_account"
    return upsert_changed_fetches(
        input_pages, digests, build_tables, output_dir, "raw_data", _RAW_ROWS_SCHEMA
    )


def dashboard_reports_from_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    json_folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build a full dashboard (raw rows, sheets and charts) for each service-by-account fetch.

    Account names come from the payer's next listing, falling back to the account ID. A fetch is
    also rebuilt when that listing changes. Returns the stored ``overall_chart`` rows.
    """
    all_pages = read_pages(spark, data_dir, json_folder)
    input_pages = pages.filter_by_layout(all_pages, "service_account", "account_list")
    listings = materialize(fetches.find_next_listings(input_pages), "listings")

    def parse_required_listings(changed_pages: DataFrame) -> DataFrame:
        changed_ids = changed_pages.select(_FETCH_KEY).distinct()
        required_ids = changed_ids.union(
            changed_ids.join(listings, _FETCH_KEY).select("listing_id")
        )
        listing_pages = semi_join(
            input_pages.filter("layout = 'account_list'"),
            materialize(required_ids, "fetch-ids"),
        )
        return pages.parse_and_materialize(listing_pages, pages.directory_entries)

    def build_tables(changed_pages: DataFrame) -> Tables:
        parse_tasks = [
            lambda: _parse_service_account_groups(changed_pages),
            lambda: parse_required_listings(changed_pages),
        ]
        groups, entries = run_together(spark, parse_tasks)
        categorized_costs = categories.bucket_services(
            _filter_valid_groups(groups), by=_FETCH_KEY
        )
        raw = materialize(
            fetches.with_listed_names(categorized_costs, listings, entries),
            "dashboard-rows",
        )
        return {
            **_build_dashboard_tables(raw),
            "quarantine": _get_rejected_records(groups, entries),
        }

    base_digests = fetches.compute_fetch_digests(
        fetches.compute_page_digests(input_pages)
    )
    listing_digests = base_digests.selectExpr(
        "fetch_id AS listing_id", "digest AS listing_digest"
    )
    listings_with_digests = skew_join(
        listings, listing_digests, ["listing_id"], spread=_FETCH_KEY
    )
    digests = fetches.compute_fetch_digests(
        base_digests.join(listings_with_digests, _FETCH_KEY, "left"), "listing_digest"
    )
    output_dir = output and f"{output}/service_account"
    return upsert_changed_fetches(
        input_pages,
        digests,
        build_tables,
        output_dir,
        "overall_chart",
        _OVERALL_CHART_SCHEMA,
    )


def _parse_service_account_groups(input_pages: DataFrame) -> DataFrame:
    deduplicated_pages = pages.deduplicate_pages(input_pages, "service_account")
    return pages.parse_and_materialize(deduplicated_pages, pages.service_account_groups)


def _build_dashboard_tables(raw: DataFrame) -> Tables:
    account_columns = [*_FETCH_ACCOUNT_KEY, "account_name"]
    category_costs = materialize(
        raw.groupBy(*account_columns, "period", "category").agg(
            F.sum("cost").alias("cost")
        ),
        "cells",
    )
    overall_segments = charts.stack_accounts_within(
        category_costs, _FETCH_KEY, ["account_id", "account_name"]
    )
    account_segments = charts.stack_segments(
        categories.dashboard_segments(category_costs, _FETCH_ACCOUNT_KEY),
        _FETCH_ACCOUNT_KEY,
    )
    return {
        "overall_chart": charts.with_bar_labels(overall_segments),
        "monthly_by_account": pivots.cost_by_period(
            overall_segments, [*account_columns, "rank"]
        ),
        "top_services": categories.top_category_shares(category_costs, by=_FETCH_KEY),
        "summary": kpis.build_dashboard_sheet(
            category_costs, kpis.OVERALL_SHEET, _FETCH_KEY
        ),
        "raw_data": raw,
        "account_services": pivots.cost_by_period(
            category_costs, [*_FETCH_ACCOUNT_KEY, "category"]
        ),
        "account_summary": kpis.build_dashboard_sheet(
            category_costs, kpis.ACCOUNT_SHEET, _FETCH_ACCOUNT_KEY
        ),
        "account_chart": charts.with_bar_labels(
            charts.flag_significant(account_segments, _FETCH_ACCOUNT_KEY)
        ),
    }


def _filter_valid_groups(groups: DataFrame) -> DataFrame:
    return groups.filter("problem IS NULL").drop("problem")


def _get_rejected_records(
    groups: DataFrame, listing_entries: DataFrame | None = None
) -> DataFrame:
    """Return quarantine records for invalid groups and unparseable cost or listing pages."""
    rejected_groups = groups.filter("problem IS NOT NULL").selectExpr(
        "fetch_id",
        "page_account_id",
        "page_no",
        "period_no",
        "group_no",
        "problem AS reason",
    )
    if listing_entries is None:
        return rejected_groups
    rejected_listings = listing_entries.filter("problem IS NOT NULL").selectExpr(
        *pages.PAGE_KEY, "payer_id AS page_account_id", "problem AS reason"
    )
    return rejected_groups.unionByName(
        rejected_listings.distinct(), allowMissingColumns=True
    )


def billing_fetch_reconciliation(
    spark: SparkSession, data_dir: str, *, json_folder: str | None = None
) -> DataFrame:
    """Reconcile each payer's organization-wide and service-by-account fetches.

    A mismatch means the cost report and the dashboard would show different unblended costs.
    """
    all_pages = read_pages(spark, data_dir, json_folder)
    deduplicated_pages = pages.deduplicate_pages(
        all_pages, "organization", "service_account"
    )
    return fetches.reconcile_fetches(
        pages.parse_and_materialize(deduplicated_pages, pages.unblended_by_service)
    )
