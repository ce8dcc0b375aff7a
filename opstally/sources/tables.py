"""Input table schemas and readers. Each table is a file or folder named ``<table>.parquet``."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

BYTES_PER_BATCH_CONF = "spark.opstally.stream.bytesPerBatch"

_TAGS_TYPE = "array<struct<tag_key string, tag_value string>>"

SCHEMAS = {
    "cost_ledger": """
        usage_date date, account_id string, service string, amortized_cost decimal(28,10),
        unblended_cost decimal(28,10), usage_quantity decimal(28,10), unit string,
        resource_id string, delivered_at timestamp""",
    "metered_costs": """
        usage_date date, account_id string, service string, amortized_cost decimal(28,10)""",
    "linked_accounts": "account_id string, account_name string",
    "cost_pages": """
        fetch_id bigint, page_no int, fetched_at timestamp, layout string, account_id string,
        body string""",
    "stored_objects": "bucket string, object_key string, content binary",
    "config_rules": """
        rule_id bigint, kind string, rule_set string,
        ip struct<effect string, operator string, cidrs array<string>>,
        route struct<priority int, pattern string, target string>,
        limits struct<parameter_key string, default_value string, allowed array<string>,
            min_length int, max_length int, min_value double, max_value double, pattern string>,
        event_filter struct<event_name string, ref_pattern string, base_ref_pattern string,
            environment string>,
        services array<string>""",
    "edge_requests": """
        request_id bigint, ts timestamp, site string, path string, source_ip string,
        source_group string, group_id string, protocol string, port int""",
    "resource_inventory": f"""
        resource_id string, kind string, account_id string, region_name string, list_pos bigint,
        created_at timestamp, tags {_TAGS_TYPE},
        instances array<struct<instance_id string, private_ip string, state string, tags {_TAGS_TYPE}>>,
        listeners array<struct<listener_id string, protocol string>>,
        ingress array<struct<protocol string, from_port int, to_port int, cidr string,
            source_group string>>,
        image struct<repository string, tag string>""",
    "stack_inventory": f"""
        stack_id bigint, account_id string, region_name string, stack_name string,
        template string, tags {_TAGS_TYPE},
        parameters array<struct<parameter_key string, parameter_value string>>,
        outputs array<struct<output_key string, output_value string>>""",
    "job_requests": """
        request_id bigint, requested_at timestamp, kind string,
        report struct<start_date string, end_date string, account_id string>,
        deploy struct<target string, service string, docker_tag string, git_ref string,
            profile string>,
        manifest struct<bucket string, object_key string>,
        runner struct<git_org string, git_token string, project_name string, vpc_id string,
            subnet_ids array<string>, security_group_id string, git_domain string,
            service_role string>""",
    "repo_events": """
        event_id bigint, ts timestamp, repository string, event_name string, git_ref string,
        base_ref string, environment string, parameters string""",
    "socket_events": """
        event_id bigint, ts timestamp, server string, socket_id string, kind string,
        transport string, reason string, payload string""",
    "queue_messages": """
        message_id bigint, ts timestamp, destination string,
        headers array<struct<header_key string, header_value string>>, body string""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    # The file source requires a directory or a glob; a glob also matches single-file tables.
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(data_dir))
    return _stream_files(spark, f"{escaped_dir}/{{{name}.parquet}}", SCHEMAS[name])


def stream_frames(spark: SparkSession, output: str) -> DataFrame:
    """Stream a relay's or producer's output frames with the ``queue_messages`` schema."""
    schema = f"{SCHEMAS['queue_messages']}, status string, queue string"
    return _stream_files(spark, f"{output}/frames", schema).drop("status", "queue")


def _stream_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    batch_bytes = spark.conf.get(BYTES_PER_BATCH_CONF, str(256 * 2**30))
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that Catalyst knows is empty and can prune from joins and unions."""
    return (
        spark.range(0)
        .selectExpr(f"inline(CAST(NULL AS array<struct<{schema}>>))")
        .limit(0)
    )


def filter_by_kind(df: DataFrame, kind: str) -> DataFrame:
    """Return the rows whose ``kind`` column equals the given value."""
    return df.filter(col("kind") == kind)
