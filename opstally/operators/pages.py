"""Parse paginated billing responses and flatten them into rows.

Pages are parsed independently and each group carries its own period, so page boundaries do not
affect the result. Invalid records are flagged in a ``problem`` column rather than dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    inline_outer,
    isnull,
    struct,
    when,
)

from opstally.functions.basics import prevent_inlining
from opstally.functions.dates import parse_padded_date
from opstally.functions.json_objects import is_json_object, parse_json_document
from opstally.functions.money import parse_amount
from opstally.runtime import fallback_settings, materialize

PAGE_KEY = ["fetch_id", "page_no"]

# Maps each ledger measure to its metric name in the response.
_METRICS = {
    "amortized_cost": "AmortizedCost",
    "unblended_cost": "UnblendedCost",
    "usage_quantity": "UsageQuantity",
}

_RESPONSE_SCHEMA = """struct<
    NextToken string,
    ResultsByTime array<struct<
        TimePeriod struct<Start string, `End` string>,
        Groups array<struct<
            Keys array<string>,
            Metrics struct<
                AmortizedCost struct<Amount string>,
                UnblendedCost struct<Amount string, Unit string>,
                UsageQuantity struct<Amount string>>>>>>,
    DimensionValues array<struct<Value string, Attributes struct<description string>>>,
    Accounts array<struct<Id string, Name string>>>"""


def filter_by_layout(pages: DataFrame, *layouts: str) -> DataFrame:
    """Return the pages with one of the given layouts, plus malformed records with no layout."""
    return pages.filter(col("layout").isin(*layouts) | isnull("layout"))


def deduplicate_pages(pages: DataFrame, *layouts: str) -> DataFrame:
    """Apply ``filter_by_layout`` and deduplicate on the page key and layout."""
    return filter_by_layout(pages, *layouts).dropDuplicates([*PAGE_KEY, "layout"])


def parse_and_materialize(
    pages: DataFrame, flatten: Callable[[DataFrame], DataFrame] = lambda parsed: parsed
) -> DataFrame:
    """Parse the pages, apply ``flatten`` and materialize the result.

    A parsed page has a typed ``response`` and, if its body cannot be read, a ``problem``.
    """
    # JSON allows duplicate keys, but Spark treats them as malformed without this setting.
    with fallback_settings(
        pages.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        return materialize(flatten(_parse_pages(pages)), "parsed-pages")


def _parse_pages(pages: DataFrame) -> DataFrame:
    parsed = pages.withColumn(
        "parsed", prevent_inlining(parse_json_document("body", _RESPONSE_SCHEMA))
    )
    is_malformed = expr(
        "fetch_id IS NULL OR page_no IS NULL OR layout IS NULL OR account_id IS NULL"
    )
    parse_error = when(is_json_object("body"), "beyond_parser_limits").otherwise(
        "invalid_json"
    )
    problem = (
        when(is_malformed, "malformed_record")
        .when(isnull("body"), "missing_body")
        .when(~col("parsed.valid"), parse_error)
    )
    response = col("parsed.value").alias("response")
    return parsed.select(*pages.columns, response, problem.alias("problem"))


def _validate_required_list(
    parsed: DataFrame, list_col: str, problem: str
) -> DataFrame:
    return parsed.withColumn(
        "problem", expr(f"coalesce(problem, if({list_col} IS NULL, '{problem}', NULL))")
    )


def _explode_groups(parsed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode pages into one typed row per group, plus one row per unreadable page."""
    periods = _validate_required_list(
        parsed, "response.ResultsByTime", "no_results"
    ).selectExpr(
        *PAGE_KEY,
        *passthrough_cols,
        "account_id AS page_account_id",
        "problem",
        """posexplode_outer(if(problem IS NULL, response.ResultsByTime, NULL))
           AS (period_no, result)""",
    )
    groups = periods.selectExpr(
        "*", "posexplode_outer(result.Groups) AS (group_no, entry)"
    )
    amounts = [
        parse_amount(f"entry.Metrics.{metric}.Amount").alias(name)
        for name, metric in _METRICS.items()
    ]
    typed_fields = struct(
        parse_padded_date("result.TimePeriod.Start").alias("start_date"),
        parse_padded_date("result.TimePeriod.End").alias("end_date"),
        *amounts,
    )
    return groups.filter("group_no IS NOT NULL OR problem IS NOT NULL").select(
        *PAGE_KEY,
        *passthrough_cols,
        "period_no",
        "group_no",
        "page_account_id",
        "problem",
        expr("entry.Keys AS keys"),
        expr("get(entry.Keys, 0) AS service"),
        expr("entry.Metrics.UnblendedCost.Unit AS unit"),
        inline_outer(array(typed_fields)),
    )


def _validate_groups(
    groups: DataFrame, *, bad_key: str, bad_date: str, bad_amount: str
) -> DataFrame:
    problem_sql = f"""coalesce(problem, CASE WHEN {bad_key} THEN 'bad_key'
                                         WHEN {bad_date} THEN 'bad_date'
                                         WHEN {bad_amount} THEN 'bad_amount' END)"""
    return groups.withColumn("problem", expr(problem_sql))


def service_groups(parsed: DataFrame) -> DataFrame:
    """Extract groups keyed by service. Valid rows have a key, both dates and all three amounts."""
    return _validate_groups(
        _explode_groups(parsed),
        bad_key="service IS NULL",
        bad_date="start_date IS NULL OR end_date IS NULL",
        bad_amount=" OR ".join(f"{name} IS NULL" for name in _METRICS),
    ).drop("keys", "unit")


def service_account_groups(parsed: DataFrame) -> DataFrame:
    """Extract groups keyed by service and account.

    Valid rows have exactly those two keys, a start date and an unblended cost.
    """
    validated = _validate_groups(
        _explode_groups(parsed).withColumn("account_id", get("keys", 1)),
        bad_key="service IS NULL OR account_id IS NULL OR size(keys) != 2",
        bad_date="start_date IS NULL",
        bad_amount="unblended_cost IS NULL",
    )
    renamed = validated.withColumnsRenamed(
        {"start_date": "period", "unblended_cost": "cost"}
    )
    return renamed.drop("keys", "end_date", "amortized_cost", "usage_quantity")


def extract_whole_month_costs(parsed: DataFrame) -> DataFrame:
    """Sum amortized cost per fetch, account, month and service for periods starting on the 1st."""
    valid_groups = _explode_groups(parsed).filter(
        "service IS NOT NULL AND amortized_cost IS NOT NULL AND dayofmonth(start_date) = 1"
    )
    keys = [
        "fetch_id",
        "page_account_id AS account_id",
        "start_date AS period",
        "service",
    ]
    return valid_groups.groupBy(*map(expr, keys)).agg(
        F.sum("amortized_cost").alias("amortized_cost")
    )


def unblended_by_service(parsed: DataFrame) -> DataFrame:
    """Sum unblended ``cost`` per fetch, period and service for groups valid for their layout."""
    valid_groups = _explode_groups(parsed, "layout").filter(
        """size(keys) = if(layout = 'service_account', 2, 1) AND keys = array_compact(keys)
           AND start_date IS NOT NULL AND end_date IS NOT NULL AND unblended_cost IS NOT NULL"""
    )
    keys = ["fetch_id", "layout", "payer_id", "start_date", "end_date", "service"]
    grouped = valid_groups.withColumnRenamed("page_account_id", "payer_id").groupBy(
        keys
    )
    return grouped.agg(F.sum("unblended_cost").alias("cost"))


def directory_entries(parsed: DataFrame) -> DataFrame:
    """Extract accounts from listing pages of either layout, plus one row per unreadable page."""
    accounts_sql = """CASE layout
        WHEN 'dimension' THEN transform(response.DimensionValues, one -> struct(
            one.Value AS id, coalesce(one.Attributes.description, 'Account ' || one.Value) AS name))
        ELSE transform(response.Accounts, one -> struct(
            one.Id AS id, coalesce(one.Name, one.Id) AS name)) END"""
    pages = _validate_required_list(
        parsed.withColumn("listed", expr(accounts_sql)), "listed", "no_listing"
    )
    entries = pages.selectExpr(
        "*", "posexplode_outer(if(problem IS NULL, listed, NULL)) AS (position, entry)"
    )
    return entries.filter("entry.id IS NOT NULL OR problem IS NOT NULL").selectExpr(
        "layout",
        "entry.id AS account_id",
        "entry.name AS account_name",
        "account_id AS payer_id",
        *PAGE_KEY,
        "position",
        "fetched_at AS first_seen",
        "problem",
    )


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry and the earliest ``first_seen`` per layout and account.

    The output is also valid input, so stored and new entries can be merged in any order.
    """
    latest_entry = F.max(struct(*PAGE_KEY, "position", "account_name", "payer_id"))
    return (
        entries.groupBy("layout", "account_id")
        .agg(latest_entry.alias("last"), F.min("first_seen").alias("first_seen"))
        .select("layout", "account_id", "last.*", "first_seen")
    )


def audit_fetches(parsed: DataFrame, readable: Column | None = None) -> DataFrame:
    """Check each fetch for missing pages, unreadable pages and unfinished pagination.

    By default a page is ``readable`` if it contains ``ResultsByTime``, ``DimensionValues`` or
    ``Accounts``. Only per-page statistics are shuffled, and duplicate pages are counted once.
    """
    if readable is None:
        readable = expr(
            """response.ResultsByTime IS NOT NULL OR response.DimensionValues IS NOT NULL
               OR response.Accounts IS NOT NULL"""
        )
    entry_count_sql = """coalesce(aggregate(response.ResultsByTime, 0L,
                                    (n, result) -> n + coalesce(array_size(result.Groups), 0)), 0)
                 + coalesce(array_size(response.DimensionValues), 0)
                 + coalesce(array_size(response.Accounts), 0) AS entries"""
    page_stats = parsed.select(
        *PAGE_KEY,
        readable.alias("readable"),
        expr("response.NextToken IS NOT NULL AS continues"),
        expr(entry_count_sql),
    )
    agg_exprs = [
        "count(*) AS pages",
        "min(page_no) AS first_page",
        "max(page_no) AS last_page",
        "greatest(max(page_no), 0) - count_if(page_no >= 1) AS missing_pages",
        "count_if(NOT readable) AS unreadable_pages",
        "max_by(readable AND continues, page_no) AS open_ended",
        "sum(entries) AS entries",
    ]
    fetch_stats = page_stats.distinct().groupBy("fetch_id").agg(*map(expr, agg_exprs))
    return fetch_stats.selectExpr(
        "*", "missing_pages = 0 AND unreadable_pages = 0 AND NOT open_ended AS complete"
    )


def validate_refreshes(parsed: DataFrame) -> DataFrame:
    """Return a rejection ``reason`` per cost fetch, or null if it can overwrite stored months."""
    has_costs = expr("problem IS NULL AND response.ResultsByTime IS NOT NULL")
    return audit_fetches(parsed, has_costs).selectExpr(
        "fetch_id",
        """CASE WHEN unreadable_pages > 0 THEN 'unreadable_page'
                WHEN missing_pages > 0 OR first_page != 1 THEN 'missing_page'
                WHEN open_ended THEN 'open_ended' END AS reason""",
    )
