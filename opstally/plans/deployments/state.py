"""Incrementally maintain the state of each deployed stack, allowing out-of-order requests.

Change detection compares each deployment with the previous one, and a late-arriving request can
fall between the two. The store therefore keeps the full deployment history and a daily summary per
stack. Each run recomputes only the days with new deployments, then merges the daily summaries of
each affected stack.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from opstally.functions.dates import utc_date
from opstally.operators import deployments
from opstally.operators.deployments import STACK_KEY
from opstally.operators.joins import skew_join
from opstally.runtime import materialize
from opstally.sinks.key_ranges import Table
from opstally.sinks.store import TableStore
from opstally.sources.tables import read_table

_ARGUMENTS_TYPE = "struct<target string, docker_tag string, git_ref string>"
_DEPLOYMENT_SUMMARY_SCHEMA = f"""request_id bigint, created_at timestamp, deployed_at timestamp,
    first_arguments {_ARGUMENTS_TYPE}, last_arguments {_ARGUMENTS_TYPE}, deployments bigint, changes bigint"""

HISTORY_TABLE = Table(
    "history",
    f"""profile string, stack_name string, day date, request_id bigint, requested_at timestamp,
        arguments {_ARGUMENTS_TYPE}""",
)
STACK_DAYS_TABLE = Table(
    "stack_days",
    f"profile string, stack_name string, day date, {_DEPLOYMENT_SUMMARY_SCHEMA}",
    key=(*STACK_KEY, "day"),
    position="xxhash64(profile, stack_name)",
)
STACKS_TABLE = Table(
    "stacks",
    """profile string, stack_name string, request_id bigint, created_at timestamp,
       deployed_at timestamp, target string, deployments bigint, changes bigint""",
    key=STACK_KEY,
)


def upsert_stacks(requests: DataFrame, rules: DataFrame, store: TableStore) -> None:
    """Upsert stack state from deployment requests that have not been processed yet."""
    new_deployments = _get_valid_deployments(requests, rules)
    history = store.read(HISTORY_TABLE)
    if store.holds(HISTORY_TABLE):
        # Use literal bounds so the scan can skip files outside the date range.
        min_day, max_day = new_deployments.agg(F.min("day"), F.max("day")).first()
        history = history.filter(col("day").between(min_day, max_day))
        new_deployments = materialize(
            new_deployments.join(history, "request_id", "left_anti"), "new-deployments"
        )
        affected_keys = new_deployments.select(*STACK_DAYS_TABLE.key).distinct()
        history = skew_join(
            history,
            affected_keys,
            STACK_DAYS_TABLE.key,
            spread=["request_id"],
            how="left_semi",
        )

    updated_days = materialize(
        deployments.summarize_days(new_deployments.unionByName(history)), "stack-days"
    )
    unchanged_days = store.read(
        STACK_DAYS_TABLE, keys=updated_days.select(*STACK_KEY)
    ).join(updated_days, list(STACK_DAYS_TABLE.key), "left_anti")
    stacks = deployments.merge_spans(
        updated_days.unionByName(unchanged_days), STACK_KEY
    )
    state = stacks.withColumn("target", col("last_arguments.target"))
    store.upsert(
        {
            HISTORY_TABLE: new_deployments,
            STACK_DAYS_TABLE: updated_days,
            STACKS_TABLE: state.drop("first_arguments", "last_arguments"),
        }
    )


def _get_valid_deployments(requests: DataFrame, rules: DataFrame) -> DataFrame:
    services = deployments.build_merged_catalog(rules).select("service")
    service_targets = deployments.expand_services(
        deployments.parse_targets(requests), services
    )
    arguments_expr = """struct(target, coalesce(docker_tag, '') AS docker_tag,
                          coalesce(git_ref, '') AS git_ref) AS arguments"""
    return service_targets.filter("status = 'ok'").select(
        *STACK_KEY,
        utc_date("requested_at").alias("day"),
        "request_id",
        "requested_at",
        expr(arguments_expr),
    )


def deployed_stack_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Apply deployment requests (create, update or no-op) and return each stack's current state."""
    store = TableStore(spark, output)
    requests = read_table(spark, data_dir, "job_requests")
    upsert_stacks(requests, read_table(spark, data_dir, "config_rules"), store)
    return store.read(STACKS_TABLE)
