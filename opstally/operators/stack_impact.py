"""Change impact analysis over transitive output-to-parameter dependencies between stacks.

Runs a multi-source breadth-first search (BFS) from all stacks at once. The sources that have
reached a stack are stored as a bitset, so stack pairs are never materialized as rows. Subgraphs
that fit in one task are searched in memory; oversized ones use iterative joins, one pass per hop.
"""

from __future__ import annotations

import functools
import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or
from pyspark.sql.pandas.types import from_arrow_schema

from opstally.operators.joins import skew_join
from opstally.operators.stack_links import (
    SUBGRAPH_KEYS,
    VALUE_KEYS,
    partition_links,
    build_links,
)
from opstally.runtime import materialize, release_materialized, register_pickle_by_value

register_pickle_by_value(__name__)

_SEARCH_BATCH_SIZE = 1024
_IMPACT_SCHEMA = pa.schema(
    {
        "stack_id": pa.int64(),
        "direct_dependents": pa.int64(),
        "affected_stacks": pa.int64(),
        "max_hops": pa.int32(),
        "on_cycle": pa.bool_(),
    }
)
# In the join-based BFS, each source is bit (stack_id % 64) of bitset word (stack_id // 64).
_OWN_WORD = "shiftright(stack_id, 6)"
_OWN_BIT = "shiftleft(1L, int(stack_id & 63))"


def compute_change_impact(stacks: DataFrame) -> DataFrame:
    """Compute ``direct_dependents``, transitively ``affected_stacks`` and ``max_hops`` per stack.

    Hops are measured along shortest paths. A stack never counts as affecting itself, but
    ``on_cycle`` is true if a path through other stacks leads back to it. Consuming its own output
    (a self-loop) does not count as a cycle.
    """
    links = partition_links(materialize(build_links(stacks), "stack-links"))
    small_subgraphs = links.where("NOT oversized").groupBy(SUBGRAPH_KEYS)
    metrics = [
        small_subgraphs.applyInArrow(
            _search_subgraph, from_arrow_schema(_IMPACT_SCHEMA)
        )
    ]
    if not (oversized := links.where("oversized")).isEmpty():
        metrics.append(_search_by_joins(oversized))
    stack_names = stacks.select("stack_id", "stack_name")
    impact = stack_names.join(
        functools.reduce(DataFrame.unionByName, metrics), "stack_id", "left"
    )
    return impact.fillna(0).fillna(False)


def _search_subgraph(links: pa.Table) -> pa.Table:
    produced = defaultdict(list)
    consumed = defaultdict(list)
    consumers = defaultdict(list)
    for link in links.select(["stack_id", "value", "gives", "takes"]).to_pylist():
        if link["gives"]:
            produced[link["stack_id"]].append(link["value"])
        if link["takes"]:
            consumed[link["stack_id"]].append(link["value"])
            consumers[link["value"]].append(link["stack_id"])

    results = [_IMPACT_SCHEMA.empty_table()]
    for sources in itertools.batched(list(produced), _SEARCH_BATCH_SIZE):
        direct, affected, max_hops = np.zeros((3, len(sources)), np.int64)
        indirect_sources: dict[str, int] = defaultdict(int)
        for hops, (value_frontier, frontier) in enumerate(
            _iter_bfs_frontiers(sources, produced, consumers), 1
        ):
            counts = _count_by_bit(frontier.values())[: len(sources)]
            affected += counts
            max_hops[counts > 0] = hops
            if hops == 1:
                direct = counts
                continue
            for value, source_bits in value_frontier.items():
                indirect_sources[value] |= source_bits
        on_cycle = [
            any(indirect_sources[value] >> bit & 1 for value in consumed[stack])
            for bit, stack in enumerate(sources)
        ]
        results.append(
            pa.table(
                [sources, direct, affected, max_hops, on_cycle], schema=_IMPACT_SCHEMA
            )
        )
    return pa.concat_tables(results)


def _iter_bfs_frontiers(
    sources: Sequence[int],
    produced: Mapping[int, list[str]],
    consumers: Mapping[str, list[int]],
) -> Iterator[tuple[dict[str, int], dict[int, int]]]:
    """Yield, per hop, bitsets of the sources reaching each value and first reaching each stack."""
    frontier = {stack: 1 << bit for bit, stack in enumerate(sources)}
    visited_stacks = defaultdict(int, frontier)
    visited_values = defaultdict(int)
    while frontier:
        value_frontier = defaultdict(int)
        for stack, source_bits in frontier.items():
            for value in produced.get(stack, ()):
                value_frontier[value] |= source_bits
        frontier = defaultdict(int)
        for value, source_bits in value_frontier.items():
            if new_value_bits := source_bits & ~visited_values[value]:
                visited_values[value] |= new_value_bits
                for stack in consumers[value]:
                    if new_stack_bits := new_value_bits & ~visited_stacks[stack]:
                        visited_stacks[stack] |= new_stack_bits
                        frontier[stack] |= new_stack_bits
        yield value_frontier, frontier


def _count_by_bit(bitsets: Iterable[int]) -> np.ndarray:
    counts = np.zeros(_SEARCH_BATCH_SIZE, np.int64)
    for batch in itertools.batched(bitsets, 4096):
        packed = b"".join(
            [bits.to_bytes(_SEARCH_BATCH_SIZE // 8, "little") for bits in batch]
        )
        unpacked = np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little")
        counts += unpacked.reshape(len(batch), -1).sum(axis=0, dtype=np.uint16)
    return counts


def _search_by_joins(links: DataFrame) -> DataFrame:
    producers, consumers = (
        links.where(role).select("stack_id", *VALUE_KEYS) for role in ("gives", "takes")
    )
    state = producers.selectExpr(
        "stack_id",
        f"{_OWN_WORD} AS word",
        f"{_OWN_BIT} AS reached",
        f"{_OWN_BIT} AS new",
    ).distinct()
    metrics, stale_dfs = [], []
    for hops in itertools.count(1):
        state = materialize(
            _advance_frontier(state, producers, consumers), "stack-searches"
        )
        metrics = [
            materialize(
                _sum_metrics([*metrics, *_compute_hop_metrics(state, hops)]),
                "stack-impact",
            )
        ]
        release_materialized(*stale_dfs)
        stale_dfs = [state, *metrics]
        if state.where("new != 0").isEmpty():
            release_materialized(state)
            return metrics[0]


def _advance_frontier(
    state: DataFrame, producers: DataFrame, consumers: DataFrame
) -> DataFrame:
    """Advance the BFS one hop, updating the ``arrived``, ``new`` and ``reached`` source bitsets."""
    frontier = skew_join(
        state.where("new != 0"), producers, ["stack_id"], spread=["word"], how="inner"
    )
    value_frontier = frontier.groupBy(*VALUE_KEYS, "word").agg(
        bit_or("new").alias("arrived")
    )
    propagated = skew_join(
        consumers, value_frontier, VALUE_KEYS, spread=["stack_id"], how="inner"
    )
    return (
        propagated.selectExpr("stack_id", "word", "arrived", "0L AS reached")
        .union(state.selectExpr("stack_id", "word", "0L AS arrived", "reached"))
        .groupBy("stack_id", "word")
        .agg(bit_or("arrived").alias("arrived"), bit_or("reached").alias("earlier"))
        .selectExpr("*", "earlier | arrived AS reached", "arrived & ~earlier AS new")
        .drop("earlier")
    )


def _compute_hop_metrics(state: DataFrame, hops: int) -> list[DataFrame]:
    """Compute one hop's contribution to the impact metrics of each source stack."""
    set_bits = "explode(filter(sequence(0, 63), bit -> getbit(new, bit) = 1)) AS bit"
    counts = (
        state.where("new != 0").groupBy("word", "new").count().selectExpr("*", set_bits)
    )
    hop_metrics = counts.selectExpr(
        "shiftleft(word, 6) + bit AS stack_id",
        f"if({hops} = 1, count, 0) AS direct_dependents",
        "count AS affected_stacks",
        f"{hops} AS max_hops",
        "false AS on_cycle",
    )
    cyclic_stacks = state.where(
        f"{hops} > 1 AND word = {_OWN_WORD} AND (arrived & {_OWN_BIT}) != 0"
    )
    return [hop_metrics, cyclic_stacks.selectExpr("stack_id", "true AS on_cycle")]


def _sum_metrics(metrics: Sequence[DataFrame]) -> DataFrame:
    unioned = functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), metrics
    )
    return unioned.groupBy("stack_id").agg(
        *[F.sum(name).alias(name) for name in ("direct_dependents", "affected_stacks")],
        *[F.max(name).alias(name) for name in ("max_hops", "on_cycle")],
    )
