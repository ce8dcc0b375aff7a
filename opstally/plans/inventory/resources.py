"""Inventory queries for instances, load balancers, images and security groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opstally.operators import exposure, resources
from opstally.sources.tables import filter_by_kind, read_table


def running_project_instances(
    spark: SparkSession, data_dir: str, *, project: str | None = None
) -> DataFrame:
    """Return running instances and their private IP addresses, optionally filtered by project."""
    return resources.get_running_instances(
        read_table(spark, data_dir, "resource_inventory"), project
    )


def domain_https_listeners(
    spark: SparkSession, data_dir: str, *, domain: str | None = None
) -> DataFrame:
    """Return the first load balancer and its HTTPS listeners per tagged domain, or for ``domain``."""
    return resources.get_domain_listeners(
        read_table(spark, data_dir, "resource_inventory"), domain
    )


def image_retention(
    spark: SparkSession, data_dir: str, *, keep: int = resources.IMAGE_RETENTION_COUNT
) -> DataFrame:
    """Flag container images that expire under a lifecycle rule retaining the latest ``keep``."""
    return resources.rank_images(
        read_table(spark, data_dir, "resource_inventory"), keep
    )


def security_group_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the group-to-group hops from the public internet to each security group."""
    security_groups = filter_by_kind(
        read_table(spark, data_dir, "resource_inventory"), "security_group"
    )
    return exposure.hops_from_internet(security_groups)
