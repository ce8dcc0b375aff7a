"""Deployment requests: target parsing, the service catalog and stack summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lag,
    lit,
    max_by,
    min_by,
    regexp_replace,
    size,
    struct,
)

from opstally.functions.basics import non_foldable_key, null_if_empty, default_if_empty
from opstally.operators.joins import skew_join
from opstally.operators.ordering import (
    SLICE_COLUMN,
    with_range_slice,
    with_running_totals,
)
from opstally.sources.tables import filter_by_kind

# Dash-separated fields of the long and short target formats.
TARGET_FIELDS = ("product", "project", "domain", "environment", "node")
SHORT_TARGET_FIELDS = ("domain", "environment", "node")

ALL_SERVICES = "all"
STACK_KEY = ("profile", "stack_name")

_COMMIT_HASH = r"\A([0-9a-f]{8})[0-9a-f]{32}\z"


def build_catalog(rules: DataFrame) -> DataFrame:
    """Concatenate all service lists, keeping duplicates and each entry's ``origin``."""
    service_lists = filter_by_kind(rules, "services").selectExpr(
        "rule_id",
        "rule_set AS origin",
        "coalesce(array_compact(services), array()) AS services",
    )
    with_offsets = with_running_totals(
        service_lists, [], ["rule_id"], {"list_no": lit(1), "entries": size("services")}
    )
    return with_offsets.selectExpr(
        "*", "posexplode(services) AS (at, service)"
    ).selectExpr(
        "int(entries - size(services) + at + 1) AS position",
        "service",
        "origin",
        "int(list_no) AS list_no",
        "at + 1 AS pos",
    )


def build_merged_catalog(rules: DataFrame) -> DataFrame:
    """Deduplicate services, taking ``origin`` from the last list that contains each one."""
    entries = filter_by_kind(rules, "services").selectExpr(
        "rule_id", "rule_set", "explode(array_compact(services)) AS service"
    )
    return entries.groupBy("service").agg(
        max_by("rule_set", "rule_id").alias("origin"), count("*").alias("mentions")
    )


def parse_targets(
    requests: DataFrame, fields: Sequence[str] = TARGET_FIELDS
) -> DataFrame:
    """Split each deployment request's target into ``fields``; the last field holds the remainder.

    ``status`` is ``missing_argument``, ``bad_target`` if a field is absent or empty, or ``ok``.
    """
    parsed = filter_by_kind(requests, "deploy").selectExpr(
        "request_id",
        "requested_at",
        "deploy.*",
        *[
            f"get(split(deploy.target, '-', {len(fields)}), {i}) AS {name}"
            for i, name in enumerate(fields)
        ],
    )
    has_all_fields = " AND ".join(f"{name} != ''" for name in fields)
    return parsed.selectExpr(
        "*",
        f"""CASE WHEN (target != '' AND service != '') IS NOT TRUE THEN 'missing_argument'
                 WHEN {has_all_fields} THEN 'ok' ELSE 'bad_target' END AS status""",
    )


def image_tag() -> Column:
    """Return ``docker_tag``, falling back to ``git_ref`` and then ``latest``.

    A ``git_ref`` that is a full commit hash is truncated to eight characters.
    """
    ref = regexp_replace(default_if_empty("git_ref", "latest"), _COMMIT_HASH, "$1")
    return coalesce(null_if_empty("docker_tag"), ref)


def parse_short_targets(requests: DataFrame) -> DataFrame:
    """Parse three-field targets; tags default to the full ref (``tag``) or its truncated form."""
    tag_exprs = {
        "tag": "coalesce(nullif(docker_tag, ''), nullif(git_ref, ''), 'latest')",
        "short_tag": "coalesce(nullif(docker_tag, ''), nullif(left(git_ref, 8), ''), 'latest')",
    }
    column_exprs = {**{name: name for name in SHORT_TARGET_FIELDS}, **tag_exprs}
    return parse_targets(requests, SHORT_TARGET_FIELDS).selectExpr(
        "request_id",
        "status",
        *[
            f"if(status = 'ok', {expr}, NULL) AS {name}"
            for name, expr in column_exprs.items()
        ],
    )


def expand_services(targets: DataFrame, services: DataFrame) -> DataFrame:
    """Expand valid requests for ``all`` to one row per ``services`` row, and add ``stack_name``.

    Other service names pass through unvalidated. If ``services`` is empty, requests for ``all``
    get status ``empty_catalog``.
    """
    catalog = services.withColumnRenamed("service", "listed").withColumn(
        "asked_for", non_foldable_key(ALL_SERVICES)
    )
    keyed_targets = targets.selectExpr(
        "*", "if(status = 'ok', service, NULL) AS asked_for"
    )
    is_catalog_empty = f"asked_for = '{ALL_SERVICES}' AND listed IS NULL"
    return (
        skew_join(keyed_targets, catalog, ["asked_for"], spread=["request_id"])
        .withColumns(
            {
                "service": coalesce("listed", "service"),
                "status": F.expr(f"if({is_catalog_empty}, 'empty_catalog', status)"),
                "profile": default_if_empty("profile", "default"),
            }
        )
        .withColumn(
            "stack_name", concat_ws("-", "service", "environment", lit("stack"))
        )
        .drop("asked_for", "listed")
    )


def build_deployment_plan(expanded_targets: DataFrame) -> DataFrame:
    """Return the deployment steps for valid requests, with defaults and template names."""
    template_expr = (
        "service || if(endswith(service, '-core'), '-template.yaml', '.yaml')"
    )
    return expanded_targets.filter("status = 'ok'").select(
        "request_id",
        F.expr("coalesce(position, 1) AS position"),
        "service",
        *TARGET_FIELDS,
        default_if_empty("git_ref", "latest").alias("git_ref"),
        image_tag().alias("docker_tag"),
        "profile",
        F.expr(f"{template_expr} AS template_name"),
        "stack_name",
    )


def check_images(targets: DataFrame, availability: DataFrame) -> DataFrame:
    """Classify each valid request's image as ``available``, ``expiring`` or ``missing``."""
    requested = targets.filter("status = 'ok'").select(
        "request_id", "project", image_tag().alias("image_tag")
    )
    images = availability.withColumnsRenamed(
        {"repository": "project", "tag": "image_tag"}
    )
    return skew_join(
        requested, images, ["project", "image_tag"], spread=["request_id"]
    ).selectExpr(
        *requested.columns,
        "coalesce(image_count, 0) AS image_count",
        """CASE WHEN survives THEN 'available'
                WHEN NOT survives THEN 'expiring' ELSE 'missing' END AS status""",
    )


def summarize_days(deployments: DataFrame) -> DataFrame:
    """Aggregate deployments per stack and ``day`` into summaries that ``merge_spans`` can merge.

    Deployments are skewed towards a few stacks, so each day is pre-aggregated by range partition.
    """
    daily_keys = [*STACK_KEY, "day"]
    spans = with_range_slice(
        deployments, [*daily_keys, "requested_at", "request_id"]
    ).selectExpr(
        *daily_keys,
        SLICE_COLUMN,
        "request_id",
        "requested_at AS created_at",
        "requested_at AS deployed_at",
        "arguments AS first_arguments",
        "arguments AS last_arguments",
        "1L AS deployments",
        "0L AS changes",
    )
    return merge_spans(merge_spans(spans, [*daily_keys, SLICE_COLUMN]), daily_keys)


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive deployment summaries, counting argument changes at their boundaries."""
    sort_key = struct("deployed_at", "request_id")
    previous_arguments = lag("last_arguments").over(
        Window.partitionBy(*keys).orderBy(sort_key)
    )
    return (
        spans.withColumn("changed", previous_arguments != col("first_arguments"))
        .groupBy(*keys)
        .agg(
            max_by("request_id", sort_key).alias("request_id"),
            F.min("created_at").alias("created_at"),
            F.max("deployed_at").alias("deployed_at"),
            min_by("first_arguments", sort_key).alias("first_arguments"),
            max_by("last_arguments", sort_key).alias("last_arguments"),
            F.sum("deployments").alias("deployments"),
            F.expr("sum(changes) + count_if(changed) AS changes"),
        )
    )
