"""Validate deployment and build requests and convert them into plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opstally.operators import builds, deployments, resources, validation
from opstally.runtime import materialize
from opstally.sinks.tables import save_table
from opstally.sources.tables import filter_by_kind, read_table

# Required arguments for build runner setup, in the order they are reported.
RUNNER_ARGUMENTS = (
    "git_org",
    "git_token",
    "project_name",
    "vpc_id",
    "subnet_ids",
    "security_group_id",
    "git_domain",
    "service_role",
)


def service_catalog_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all service lists into an ordered catalog, keeping duplicates and each entry's origin."""
    return deployments.build_catalog(read_table(spark, data_dir, "config_rules"))


def service_catalog_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the catalog by service, taking the origin from the last list containing it."""
    return deployments.build_merged_catalog(read_table(spark, data_dir, "config_rules"))


def deployment_plan(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Expand deployment requests into steps with target fields, image tag, template and stack.

    Writes the ``plan`` and ``quarantine`` tables and returns ``plan``.
    """
    targets = deployments.parse_targets(read_table(spark, data_dir, "job_requests"))
    service_targets = deployments.expand_services(
        targets, service_catalog_union(spark, data_dir)
    )
    rejected_targets = service_targets.filter("status != 'ok'").selectExpr(
        "request_id", "target", "service", "status AS reason"
    )
    return save_table(
        deployments.build_deployment_plan(service_targets),
        output,
        "plan",
        quarantine=rejected_targets,
    )


def short_target_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse deployment requests in the three-field target format and derive their image tags."""
    return deployments.parse_short_targets(read_table(spark, data_dir, "job_requests"))


def deployment_image_check(
    spark: SparkSession, data_dir: str, *, keep: int = resources.IMAGE_RETENTION_COUNT
) -> DataFrame:
    """Check which deployments can be rerun: their image exists and is within the retention limit."""
    targets = deployments.parse_targets(read_table(spark, data_dir, "job_requests"))
    images = resources.image_availability(
        read_table(spark, data_dir, "resource_inventory"), keep
    )
    return deployments.check_images(targets, images)


def runner_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate build runner setup requests and list any missing required arguments."""
    requests = filter_by_kind(read_table(spark, data_dir, "job_requests"), "runner")
    arguments = requests.select("request_id", "runner.*")
    return validation.check_required_fields(
        arguments, "request_id", RUNNER_ARGUMENTS, lists=["subnet_ids"]
    )


def build_parameter_rows(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Explode each repository event's JSON parameters into build environment variables.

    Writes the ``parameters`` and ``quarantine`` tables and returns ``parameters``.
    """
    events = read_table(spark, data_dir, "repo_events")
    parsed_events = materialize(builds.parse_parameters(events), "build-parameters")
    rejected_events = parsed_events.filter("members IS NULL").selectExpr(
        "event_id", "parameters", "'not_a_json_object' AS reason"
    )
    return save_table(
        builds.explode_parameters(parsed_events),
        output,
        "parameters",
        quarantine=rejected_events,
    )
