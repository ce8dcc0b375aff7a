"""Topological sort of stacks into deployment waves, based on the outputs they consume."""

from __future__ import annotations

import functools
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from opstally.operators.joins import skew_join
from opstally.operators.stack_links import (
    SUBGRAPH_KEYS,
    LOCATION_KEYS,
    VALUE_KEYS,
    partition_links,
    build_links,
)
from opstally.runtime import (
    materialize,
    release_materialized,
    rows_per_task,
    new_scratch_path,
    register_pickle_by_value,
    write_parquet,
)

register_pickle_by_value(__name__)

# A value with more producers than this is a hot key: its producers are counted, not enumerated.
MAX_LISTED_PRODUCERS = 64

_WAVES_SCHEMA = "stack_id bigint, wave int"


def compute_deploy_waves(
    stacks: DataFrame, max_listed_producers: int = MAX_LISTED_PRODUCERS
) -> DataFrame:
    """Count each stack's direct ``dependencies`` and assign a ``wave`` unless a cycle blocks it."""
    links = materialize(build_links(stacks), "stack-links")
    partial_results = [
        stacks.select("stack_id", "stack_name"),
        links.selectExpr("stack_id", "true AS linked"),
        *_count_dependencies(links, max_listed_producers),
        _assign_waves(partition_links(links)),
    ]
    unioned = functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), partial_results
    )
    metrics = unioned.groupBy("stack_id").agg(
        F.max("stack_name").alias("stack_name"),
        F.expr("coalesce(sum(dependencies), 0) AS dependencies"),
        F.expr("if(bool_or(linked), max(wave), 0) AS wave"),
    )
    return metrics.selectExpr("*", "wave IS NULL AS blocked")


def _count_dependencies(links: DataFrame, max_listed_producers: int) -> list[DataFrame]:
    """Return partial counts that sum to the number of distinct other stacks each one depends on."""
    stack_window = Window.partitionBy("stack_id")

    def collect_hot_values(role: str) -> Column:
        values = collect_set(
            F.expr(f"if({role} AND givers > {max_listed_producers}, value, NULL)")
        )
        return sort_array(values.over(stack_window))

    links = links.withColumns(
        {
            "crowded_given": collect_hot_values("gives"),
            "crowded_taken": collect_hot_values("takes"),
        }
    )
    cold_links = links.filter(col("givers") <= max_listed_producers)
    producers = cold_links.filter("gives").selectExpr(
        *VALUE_KEYS, "stack_id AS giver", "crowded_given"
    )
    consumers = cold_links.filter("takes").select(
        *VALUE_KEYS, "stack_id", "crowded_taken"
    )
    cold_counts = (
        skew_join(consumers, producers, VALUE_KEYS, spread=["stack_id"], how="inner")
        .filter(
            "giver != stack_id AND NOT arrays_overlap(crowded_given, crowded_taken)"
        )
        .groupBy("stack_id")
        .agg(count_distinct("giver").alias("dependencies"))
    )
    return [
        cold_counts,
        _count_hot_value_dependencies(
            links.filter(col("givers") > max_listed_producers)
        ),
    ]


def _count_hot_value_dependencies(links: DataFrame) -> DataFrame:
    """Count dependencies through hot values, grouping producers of the same set of hot values."""
    stacks = links.select(
        *LOCATION_KEYS, "stack_id", "crowded_given", "crowded_taken"
    ).distinct()
    consumer_keys = [*LOCATION_KEYS, "crowded_taken"]
    producer_groups = stacks.groupBy(*LOCATION_KEYS, "crowded_given").count()
    produced = producer_groups.withColumn("value", explode("crowded_given"))
    consumed = (
        stacks.select(consumer_keys)
        .distinct()
        .withColumn("value", explode("crowded_taken"))
    )
    producer_counts = (
        skew_join(consumed, produced, VALUE_KEYS, spread=["crowded_taken"], how="inner")
        .drop("value")
        .distinct()
        .groupBy(consumer_keys)
        .agg(F.sum("count").alias("givers"))
    )
    return skew_join(
        stacks, producer_counts, consumer_keys, spread=["stack_id"], how="inner"
    ).selectExpr(
        "stack_id",
        "givers - int(arrays_overlap(crowded_given, crowded_taken)) AS dependencies",
    )


def _assign_waves(links: DataFrame) -> DataFrame:
    """Assign a wave to every linked stack that is not blocked by a cycle.

    Each subgraph is one block, except oversized ones, which are hash-partitioned by stack into
    several. In each pass, every block schedules all the stacks it can resolve locally, to any
    depth. Between passes, the scheduled stacks' values update the remaining producer count
    (``givers``) and the ``earliest`` allowed wave in the other blocks.
    """
    spark = links.sparkSession
    scratch_path = new_scratch_path(spark, "waves")
    stale_dfs = []
    pending = links.withColumn("earliest", lit(0))
    while True:
        num_blocks = ceil(count("*") / rows_per_task(spark)).alias("blocks")
        block_counts = (
            pending.filter("oversized").groupBy(SUBGRAPH_KEYS).agg(num_blocks)
        )
        joined = skew_join(
            pending, block_counts, SUBGRAPH_KEYS, spread=["stack_id"]
        ).fillna({"blocks": 1})
        grouped = joined.groupBy(*SUBGRAPH_KEYS, pmod(xxhash64("stack_id"), "blocks"))
        scheduled = materialize(
            grouped.applyInArrow(_release_stacks, _WAVES_SCHEMA), "released-stacks"
        )
        write_parquet(scheduled, scratch_path, append=True)
        # Single-block subgraphs finish in one pass, so only multi-block ones carry over.
        multi_block_links = joined.filter("blocks > 1").drop("blocks")
        if not scheduled.count() or not multi_block_links.count():
            return spark.read.schema(_WAVES_SCHEMA).parquet(scratch_path)
        pending = materialize(
            _propagate_releases(multi_block_links, scheduled), "stack-links"
        )
        release_materialized(scheduled, *stale_dfs)
        stale_dfs = [pending]


def _propagate_releases(links: DataFrame, scheduled: DataFrame) -> DataFrame:
    frontier = (
        links.filter("gives")
        .join(scheduled, "stack_id")
        .groupBy(VALUE_KEYS)
        .agg(count("*").alias("gone"), F.max("wave").alias("wave"))
    )
    pending = links.join(scheduled, "stack_id", "left_anti")
    updates = {
        "givers": "givers - coalesce(gone, 0)",
        "earliest": "greatest(earliest, wave + 1)",
    }
    return (
        skew_join(pending, frontier, VALUE_KEYS, spread=["stack_id"])
        .withColumns({name: F.expr(expr) for name, expr in updates.items()})
        .drop("gone", "wave")
    )


def _release_stacks(links: pa.Table) -> pa.Table:
    """Assign waves within a block using Kahn's algorithm, in time linear in the number of links."""
    producer_counts = {}
    earliest_wave = {}
    waves = {}
    in_degree = Counter()
    produced = defaultdict(list)
    consumed = defaultdict(list)
    waiting = defaultdict(list)
    for link in links.to_pylist():
        stack, value = link["stack_id"], link["value"]
        producer_counts[value], earliest_wave[value] = link["givers"], link["earliest"]
        if link["gives"]:
            produced[stack].append(value)
        if link["takes"]:
            consumed[stack].append(value)
        # A consumer that also produces the value waits until it is the only remaining producer.
        if link["takes"] and link["givers"] > link["gives"]:
            waiting[value, link["gives"]].append(stack)
            in_degree[stack] += 1

    ready = list((produced.keys() | consumed.keys()) - in_degree.keys())
    while ready:
        stack = ready.pop()
        waves[stack] = max(
            (earliest_wave[value] for value in consumed[stack]), default=0
        )
        for value in produced[stack]:
            producer_counts[value] -= 1
            earliest_wave[value] = max(earliest_wave[value], waves[stack] + 1)
            for consumer in waiting.pop((value, producer_counts[value]), ()):
                in_degree[consumer] -= 1
                if not in_degree[consumer]:
                    ready.append(consumer)
    columns = [pa.array(waves.keys(), pa.int64()), pa.array(waves.values(), pa.int32())]
    return pa.table(columns, names=["stack_id", "wave"])
