"""Distributed connected components.

Alternates large-star and small-star steps as in Kiveris et al. (2014), so the number of
iterations is polylogarithmic in the size of the largest component. Small-star is extended to
contract all the edges that a task processes together, which can only speed up convergence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from opstally.operators.joins import skew_join
from opstally.runtime import materialize, release_materialized, register_pickle_by_value

register_pickle_by_value(__name__)

LINK_SCHEMA = "node long, parent long"
_LINKS_IN_MEMORY = 1 << 19


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    Each edge must point from a ``node`` to a smaller ``parent``.
    """
    to_release = []
    while True:
        rebalanced = edges.select("node", "parent").hint("rebalance", "node")
        edges = materialize(rebalanced.mapInArrow(_small_star, LINK_SCHEMA), "links")
        release_materialized(*to_release)
        roots = materialize(
            edges.groupBy("node").agg(F.min("parent").alias("root")), "roots"
        )
        if _is_star_forest(edges):
            release_materialized(edges)
            return roots
        to_release = [edges, roots]
        grandparents = roots.withColumnRenamed("node", "parent")
        edges = skew_join(edges, grandparents, ["parent"], spread=["node"]).withColumn(
            "parent", coalesce("root", "parent")
        )


def contracted(pairs: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract 2-by-n edge arrays into fewer edges with the same connectivity."""
    buffer, edge_count = [], 0
    for chunk in pairs:
        buffer.append(chunk)
        edge_count += chunk.shape[1]
        if edge_count >= _LINKS_IN_MEMORY:
            yield _build_star_edges(np.hstack(buffer))
            buffer, edge_count = [], 0
    if edge_count:
        yield _build_star_edges(np.hstack(buffer))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    self_loops = edges.select(col("parent").alias("node"), "parent")
    by_node = edges.unionByName(self_loops).groupBy("node")
    return (
        not by_node.agg((F.min("parent") < F.max("parent")).alias("torn"))
        .filter("torn")
        .count()
    )


def _small_star(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contracted(np.stack([batch["node"], batch["parent"]]) for batch in batches)


def _build_star_edges(pairs: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(pairs, return_inverse=True)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[leaves], "parent": nodes[root[leaves]]})
