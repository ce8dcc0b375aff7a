"""Shortest-path distance from the public internet to each security group."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from opstally.operators.joins import skew_join
from opstally.runtime import materialize, release_materialized

ANY_IPV4_CIDR = "0.0.0.0/0"

_HOPS_PER_PASS = 4
_PASSES_BEFORE_SHORTCUTS = 3
# Cap the shortcut length, which would otherwise double indefinitely on a cycle.
_MAX_SHORTCUT_LENGTH = 2**20


def hops_from_internet(groups: DataFrame) -> DataFrame:
    """Return each group's minimum hop count from a public group, and that ``entry_group``.

    Runs a multi-source breadth-first search from all public groups, with several hops per
    materialized iteration. Ties go to the smallest ``entry_group``. Long searches also use pointer
    jumping: shortcut edges double in length each iteration, so a chain takes a logarithmic number
    of iterations. A shortcut is a valid route but not necessarily the shortest, so a group
    re-enters the frontier whenever its route improves.
    """
    edges = materialize(_steps(groups), "group-steps")
    vertices = edges.filter("length = 0")
    frontier = reached = vertices.filter("is_public").selectExpr(
        "group_id", "0 AS hops", "group_id AS entry_group"
    )
    shortcuts = _deduplicate_edges_by_target(edges)
    to_release = []
    for iteration in itertools.count():
        for _ in range(_HOPS_PER_PASS):
            frontier = _extend_routes(frontier, edges)
        routes = reached.withColumn("is_open", lit(False)).unionByName(frontier)
        if iteration >= _PASSES_BEFORE_SHORTCUTS:
            shortcuts = materialize(_double_shortcuts(shortcuts), "group-shortcuts")
            routes = routes.unionByName(_extend_routes(reached, shortcuts))
        reached = materialize(_keep_shortest_routes(routes), "reached-groups")
        release_materialized(*to_release)
        to_release = (
            [reached, shortcuts] if iteration >= _PASSES_BEFORE_SHORTCUTS else [reached]
        )
        frontier = reached.filter("is_open")
        if frontier.isEmpty():
            break
    return vertices.join(reached, "group_id", "left").selectExpr(
        "group_id", "hops IS NOT NULL AS exposed", "hops", "entry_group"
    )


def _steps(groups: DataFrame) -> DataFrame:
    """Build length-1 edges into each group from its ingress sources, plus length-0 self-loops."""
    source_groups = "coalesce(array_compact(ingress.source_group), array())"
    return groups.selectExpr(
        f"explode(array_union(array(resource_id), {source_groups})) AS group_id",
        "resource_id AS next_group",
        f"array_contains(ingress.cidr, '{ANY_IPV4_CIDR}') AS is_public",
    ).selectExpr("*", "int(group_id != next_group) AS length")


def _deduplicate_edges_by_target(edges: DataFrame) -> DataFrame:
    """Keep one incoming edge per group, so doubling never yields more shortcuts than groups."""
    by_target = edges.filter("length = 1").groupBy("next_group", "length")
    return by_target.agg(F.min("group_id").alias("group_id"))


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    predecessors = shortcuts.selectExpr("group_id AS origin", "next_group AS group_id")
    return (
        skew_join(
            shortcuts, predecessors, ["group_id"], spread=["next_group"], how="inner"
        )
        .selectExpr("origin AS group_id", "next_group", "2 * length AS length")
        .filter(col("length") <= _MAX_SHORTCUT_LENGTH)
    )


def _extend_routes(routes: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend routes by one edge, flagging newly reached groups with ``is_open``."""
    extended = skew_join(
        edges, routes, ["group_id"], spread=["next_group"], how="inner"
    ).selectExpr(
        "next_group AS group_id",
        "hops + length AS hops",
        "entry_group",
        "length > 0 AS is_open",
    )
    return _keep_shortest_routes(extended)


def _keep_shortest_routes(routes: DataFrame) -> DataFrame:
    shortest = F.min(struct("hops", "entry_group", "is_open")).alias("best")
    return routes.groupBy("group_id").agg(shortest).select("group_id", "best.*")
