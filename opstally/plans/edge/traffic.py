"""Derive access decisions, routing and responses from the edge request log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from opstally.functions.dates import utc_date
from opstally.functions.paths import project_key
from opstally.operators import access, certificates, downloads, sketches
from opstally.sinks.tables import save_table
from opstally.sources.tables import filter_by_kind, read_table

DEFAULT_BUCKET = "pki-files"
DEFAULT_ROOT_FOLDER = "root-folder"


def _read_requests(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated requests. Duplicates are identical, so only needed columns are shuffled."""
    return (
        read_table(spark, data_dir, "edge_requests")
        .select("request_id", *columns)
        .distinct()
    )


def _read_http_requests(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return _read_requests(spark, data_dir, "path", *columns).filter("path IS NOT NULL")


def _read_bucket_objects(spark: SparkSession, data_dir: str, bucket: str) -> DataFrame:
    return downloads.filter_by_bucket(
        read_table(spark, data_dir, "stored_objects"), bucket
    )


def _read_flows_and_groups(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    columns = "group_id", "protocol", "port", "source_ip", "source_group"
    security_groups = filter_by_kind(
        read_table(spark, data_dir, "resource_inventory"), "security_group"
    )
    return _read_requests(spark, data_dir, *columns), security_groups


def request_path_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the object key for each request path in all four path modes."""
    return downloads.derive_path_keys(_read_http_requests(spark, data_dir))


def source_ip_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate requests against their site's IP policy, returning the decision and its statement."""
    requests = _read_requests(spark, data_dir, "site", "source_ip").filter(
        "site IS NOT NULL"
    )
    decisions = access.with_ip_decision(
        requests, read_table(spark, data_dir, "config_rules")
    )
    return decisions.drop("source_ip")


def request_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each request to the target of its site's best matching rule, or to the default 404."""
    requests = _read_http_requests(spark, data_dir, "site")
    routed_requests = access.with_route(
        requests, read_table(spark, data_dir, "config_rules")
    )
    return routed_requests.drop("path").selectExpr(
        "*", "if(rule_id IS NULL, 404, NULL) AS default_status"
    )


def route_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's request count and last-used time to find unused or shadowed rules."""
    rules = read_table(spark, data_dir, "config_rules")
    rule_usage = (
        access.with_route(_read_http_requests(spark, data_dir, "site", "ts"), rules)
        .groupBy("rule_id")
        .agg(count("*").alias("requests"), F.max("ts").alias("last_used_at"))
    )
    routes = filter_by_kind(rules, "route").selectExpr(
        "rule_id", "rule_set AS site", "route.*"
    )
    return routes.join(rule_usage, "rule_id", "left").fillna({"requests": 0})


def ingress_flow_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each inbound flow is allowed by an ingress rule of its security group."""
    return access.evaluate_ingress(*_read_flows_and_groups(spark, data_dir))


def least_privilege_ingress(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Propose ingress rules restricted to the observed ports and sources, and find unused rules.

    Writes the ``proposed_rules`` table, which pairs each proposal with its ``old_rule``. The
    inventory itself is never modified.
    """
    proposals = access.narrow_ingress_rules(*_read_flows_and_groups(spark, data_dir))
    return save_table(proposals, output, "proposed_rules").drop("old_rule")


def project_file_responses(
    spark: SparkSession,
    data_dir: str,
    *,
    bucket: str = DEFAULT_BUCKET,
    root_folder: str | None = DEFAULT_ROOT_FOLDER,
    bodies: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Build complete responses for ``/pki/<project>/<file>`` requests."""
    requests = _read_http_requests(spark, data_dir)
    files = _read_bucket_objects(spark, data_dir, bucket)
    responses = downloads.build_project_responses(requests, files, root_folder, bodies)
    return save_table(responses, output, "responses")


def certificate_download_responses(
    spark: SparkSession,
    data_dir: str,
    *,
    bucket: str = DEFAULT_BUCKET,
    modes: Sequence[str] = ("raw", "prefix"),
    bodies: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Build attachment responses for certificate downloads in each plain path mode."""
    requests = _read_http_requests(spark, data_dir)
    files = _read_bucket_objects(spark, data_dir, bucket)
    responses = downloads.build_certificate_responses(requests, files, modes, bodies)
    return save_table(responses, output, "responses")


def gateway_file_responses(
    spark: SparkSession,
    data_dir: str,
    *,
    bucket: str = DEFAULT_BUCKET,
    bodies: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Apply the IP policy to each request, then build the response for its URL-decoded key."""
    requests = _read_http_requests(spark, data_dir, "site", "source_ip")
    decisions = access.with_ip_decision(
        requests, read_table(spark, data_dir, "config_rules")
    )
    responses = downloads.build_gateway_responses(
        decisions, _read_bucket_objects(spark, data_dir, bucket), bodies
    )
    return save_table(responses, output, "responses")


def edge_request_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    bucket: str = DEFAULT_BUCKET,
    root_folder: str | None = DEFAULT_ROOT_FOLDER,
    file_target: str = "file-reader",
) -> DataFrame:
    """Route requests, look up their files and aggregate daily outcomes and bytes per site."""
    requests = (
        _read_http_requests(spark, data_dir, "site", "ts", "source_ip")
        .filter("site IS NOT NULL")
        .withColumn("request_date", utc_date("ts"))
    )
    routed_requests = access.with_route(
        requests, read_table(spark, data_dir, "config_rules")
    )
    files = _read_bucket_objects(spark, data_dir, bucket)
    return downloads.aggregate_daily_outcomes(
        routed_requests, files, root_folder, file_target
    )


def expired_certificate_downloads(
    spark: SparkSession,
    data_dir: str,
    *,
    bucket: str = DEFAULT_BUCKET,
    root_folder: str | None = DEFAULT_ROOT_FOLDER,
) -> DataFrame:
    """Find certificates that clients downloaded outside their validity period."""
    requests = _read_http_requests(spark, data_dir, "ts", "source_ip")
    keyed_requests = requests.withColumn(
        "object_key", project_key("path", root_folder)
    ).drop("path")
    files = downloads.filter_requested_files(
        _read_bucket_objects(spark, data_dir, bucket),
        keyed_requests.select("object_key"),
    )
    return certificates.find_invalid_downloads(
        keyed_requests, certificates.build_certificate_inventory(files)
    )


def approx_frequent_paths(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find caching candidates: paths that account for at least ``share`` of all requests."""
    return sketches.find_frequent_values(
        read_table(spark, data_dir, "edge_requests"), "path", share
    )
