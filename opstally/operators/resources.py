"""Lookups over a snapshot of instances, load balancers and container images."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    asc,
    bool_or,
    col,
    desc,
    explode,
    expr,
    lit,
)

from opstally.operators.ordering import with_rank
from opstally.sources.tables import filter_by_kind

IMAGE_RETENTION_COUNT = 10

_REPOSITORY_KEYS = ["account_id", "region_name", "repository"]


def tag_values(key: str) -> Column:
    """Return the distinct non-empty values in ``tags`` for the given key."""
    matching_tags = F.filter(
        "tags", lambda tag: (tag["tag_key"] == key) & (tag["tag_value"] != "")
    )
    return array_distinct(matching_tags["tag_value"])


def _select_instances(inventory: DataFrame) -> DataFrame:
    instances = filter_by_kind(inventory, "reservation").selectExpr(
        "account_id", "region_name", "inline(instances)"
    )
    return instances.filter("instance_id IS NOT NULL")


def get_running_instances(
    inventory: DataFrame, project: str | None = None
) -> DataFrame:
    """Return running instances and their private IPs per project, optionally for just one."""
    running = (
        _select_instances(inventory)
        .filter("state = 'running'")
        .withColumn("project", explode(tag_values("Project")))
        .select("project", "account_id", "region_name", "instance_id", "private_ip")
    )
    return (
        running.filter(col("project") == project) if project else running
    ).distinct()


def get_instance_projects(inventory: DataFrame) -> DataFrame:
    """Return one row per instance with its first project in code point order, or null."""
    project = F.min(array_min(tag_values("Project")))
    return (
        _select_instances(inventory)
        .groupBy("instance_id")
        .agg(project.alias("project"))
    )


def get_domain_listeners(inventory: DataFrame, domain: str | None = None) -> DataFrame:
    """Return the first listed load balancer and its HTTPS listeners per account, region and domain.

    Domains come from tags, and there is no fallback to later load balancers. If no load balancer
    matches ``domain``, the result is a single row with status ``unknown_domain``.
    """
    balancers = filter_by_kind(inventory, "balancer").withColumn(
        "domain", explode(tag_values("Domain_name"))
    )
    if domain:
        balancers = balancers.filter(col("domain") == domain)
    https_ids = (
        "array_compact(filter(listeners, one -> one.protocol = 'HTTPS').listener_id)"
    )
    listeners = (
        balancers.groupBy("account_id", "region_name", "domain")
        .agg(expr(f"min(struct(list_pos, resource_id, {https_ids} AS ids)) AS first"))
        .selectExpr(
            "account_id",
            "region_name",
            "domain",
            "first.resource_id AS balancer_id",
            "if(size(first.ids) > 0, array_join(first.ids, ','), NULL) AS listener_ids",
            "if(size(first.ids) > 0, 'ok', 'no_https_listener') AS status",
        )
    )
    if not domain:
        return listeners
    requested = inventory.sparkSession.range(1).select(lit(domain).alias("domain"))
    result = requested.join(listeners, "domain", "left").fillna(
        {"status": "unknown_domain"}
    )
    return result.select(listeners.columns)


def _select_images(inventory: DataFrame) -> DataFrame:
    return filter_by_kind(inventory, "image").selectExpr(
        "resource_id",
        "account_id",
        "region_name",
        "created_at",
        "image.*",
        "coalesce(image.tag != '', false) AS tagged",
    )


def _newest_first() -> list[Column]:
    return [desc("created_at"), asc("resource_id")]


def rank_images(
    inventory: DataFrame, retention_count: int = IMAGE_RETENTION_COUNT
) -> DataFrame:
    """Rank each repository's tagged images, newest first, and flag the expired ones.

    An image expires when its rank exceeds ``retention_count``. Untagged images have no rank and
    never expire.
    """
    ranked = with_rank(
        _select_images(inventory), [*_REPOSITORY_KEYS, "tagged"], _newest_first()
    )
    return ranked.select(
        "resource_id",
        "repository",
        "tag",
        expr("if(tagged, int(rank), NULL) AS rank"),
        (col("tagged") & (col("rank") > retention_count)).alias("expired"),
    )


def image_availability(
    inventory: DataFrame, retention_count: int = IMAGE_RETENTION_COUNT
) -> DataFrame:
    """Count images per repository name and tag, setting ``survives`` if any of them is retained."""
    tagged = _select_images(inventory).filter("tagged")
    # Filtering on the row number lets Spark apply the per-repository limit before the shuffle.
    row_number = F.row_number().over(
        Window.partitionBy(_REPOSITORY_KEYS).orderBy(_newest_first())
    )
    retained = tagged.withColumn("place", row_number).filter(
        col("place") <= retention_count
    )
    return (
        tagged.selectExpr("repository", "tag", "1 AS images", "false AS survives")
        .unionByName(
            retained.selectExpr("repository", "tag", "0 AS images", "true AS survives")
        )
        .groupBy("repository", "tag")
        .agg(
            F.sum("images").alias("image_count"), bool_or("survives").alias("survives")
        )
    )
