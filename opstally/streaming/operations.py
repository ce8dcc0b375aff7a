"""Streaming jobs for billing line items, inbound requests and repository events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from opstally.functions.basics import folder_name
from opstally.functions.dates import month_label
from opstally.operators import access, builds, costs
from opstally.runtime import materialize
from opstally.sinks.key_ranges import Table
from opstally.sinks.outbox import Outbox
from opstally.sinks.store import TableStore
from opstally.sources.tables import read_table, stream_table
from opstally.streaming import runner

LEDGER_TOTALS_TABLE = Table(
    "totals",
    """account_id string, month string, service string, amortized_cost decimal(38,10),
       unblended_cost decimal(38,10), refund decimal(38,10), line_count bigint,
       last_delivered_at timestamp""",
    key=("account_id", "month", "service"),
    partition="month",
    position="xxhash64(account_id)",
)
HOURLY_DECISIONS_TABLE = Table(
    "decisions",
    """site string, hour_start timestamp, allowed bigint, denied bigint, implicitly_denied bigint,
       day date""",
    key=("site", "hour_start", "day"),
    partition="day",
    position="unix_seconds(hour_start)",
)
_BUILD_KEY = ("event_id", "target")
_BUILD_SCHEMA = """event_id bigint, target string, rule_id bigint, ts timestamp, repository string,
    git_ref string, parameters string, queue string"""


def ledger_totals_stream(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain monthly totals per account and service as billing line items arrive.

    There is no watermark, so a line item that arrives weeks late still updates its usage month.
    """
    totals = (
        stream_table(spark, data_dir, "cost_ledger")
        .groupBy("account_id", costs.usage_period(), "service")
        .agg(
            F.sum("amortized_cost").alias("amortized_cost"),
            F.sum("unblended_cost").alias("unblended_cost"),
            count("*").alias("line_count"),
            F.max("delivered_at").alias("last_delivered_at"),
        )
    )
    monthly_totals = (
        costs.with_refund(totals)
        .withColumn("month", month_label("period"))
        .drop("period")
    )
    return runner.upsert_into_table(monthly_totals, output, LEDGER_TOTALS_TABLE)


def denied_request_stream(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain hourly counts of the requests allowed and denied by each site's IP policy."""
    requests = (
        stream_table(spark, data_dir, "edge_requests")
        .filter("site IS NOT NULL")
        .select("request_id", "ts", "site", "source_ip")
    )
    rules = read_table(spark, data_dir, "config_rules")

    def count_decisions(windowed_requests: DataFrame) -> DataFrame:
        decisions = access.with_ip_decision(windowed_requests, rules)
        return decisions.groupBy(
            "site", "day", col("window_start").alias("hour_start")
        ).agg(
            expr("count_if(decision = 'allow') AS allowed"),
            expr("count_if(decision = 'deny') AS denied"),
            expr("count_if(decision = 'implicit_deny') AS implicitly_denied"),
        )

    return runner.count_in_windows(
        requests, "request_id", 60, count_decisions, output, HOURLY_DECISIONS_TABLE
    )


def build_trigger_dispatch(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Queue a build, with the event's parameters, for every target whose filters an event matches.

    A redelivered event does not trigger a duplicate build, even if the first was already dequeued.
    """
    rules = read_table(spark, data_dir, "config_rules")
    store = TableStore(spark, output)
    outbox = Outbox(store, "builds", _BUILD_SCHEMA, _BUILD_KEY, subfolders=["queue"])

    def dispatch_builds(events: DataFrame) -> None:
        matches = materialize(builds.match_event_filters(events, rules), "matches")
        build_requests = matches.drop("event_name", "base_ref", "environment")
        outbox.send(build_requests.withColumn("queue", folder_name("target")))

    runner.for_each_batch(
        stream_table(spark, data_dir, "repo_events"), store.folder, dispatch_builds
    )
    return outbox.read().drop("parameters", "queue")
