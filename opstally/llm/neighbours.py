"""Approximate nearest neighbour search by inner product, over learned partitions.

A learned router assigns each vector to a partition. Each query is scored exactly against all
vectors in its most probable partitions. The number of probes needed to reach the target recall
depends on the data, so it is calibrated against a brute-force search.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    assert_true,
    broadcast,
    col,
    desc,
    exists,
    explode,
    expr,
    forall,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
)

from opstally.llm.batches import to_list_array, lengths_to_offsets, concat_ranges
from opstally.llm.corpus import hash_sample
from opstally.llm.routing import Router, normalize_vectors, fit_router, nearest_points
from opstally.runtime import (
    materialize,
    register_pickle_by_value,
    get_shuffle_partitions,
)

register_pickle_by_value(__name__)

_NEIGHBOURS_SCHEMA = "query_id long, vec_id array<long>, score array<double>"
_TILE_KEY = ["partition", "vector_block", "query_block"]
_SAMPLE_PER_PARTITION = 128
_MIN_SAMPLE_PER_PARTITION = 32
_GRAPH_ROWS_PER_TASK = 2048
_MAX_SCORES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class PartitionIndex:
    """The materialized ``vectors`` with their ``partition``, the partition sizes, and the router."""

    vectors: DataFrame
    sizes: np.ndarray
    router: Router


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` from rows with an id and a finite, non-zero vector."""
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return df.filter(is_valid).select(col("vec_id").cast("long"), "embedding")


def build_index(
    df: DataFrame,
    rows_per_partition: int = 4096,
    least_partitions: int = 64,
    sample_size: int = 65_536,
    graph_neighbours: int = 10,
    seed: int = 0,
) -> PartitionIndex:
    """Fit a router on at most ``sample_size`` vectors and assign every vector to a partition.

    One partition is created per ``rows_per_partition`` vectors, which keeps the cost of a probe
    independent of table size. Partitions grow once the sample cannot supply 32 vectors for each.

    Only rows that pass ``filter_valid_vectors`` are indexed, and they must all have the same
    dimension. Rows are deduplicated by ``vec_id``, keeping the smallest vector. A small table gets
    fewer partitions, and an empty table produces an empty index.
    """
    vectors = filter_valid_vectors(df)
    counts_by_dim = _count_by_dimension(vectors) or {1: 0}
    if len(counts_by_dim) > 1:
        raise ValueError(
            f"One index cannot hold vectors of the lengths {sorted(counts_by_dim)}"
        )
    ((dim, count),) = counts_by_dim.items()
    vectors = _deduplicate_vectors(vectors)

    target_partitions = max(least_partitions, count // rows_per_partition)
    sample = _sample_vectors(
        vectors, min(sample_size, target_partitions * _SAMPLE_PER_PARTITION), seed
    )
    points = normalize_vectors(_to_matrix(sample) if count else np.ones((1, dim)))
    num_partitions = max(
        1, min(target_partitions, len(points) // _MIN_SAMPLE_PER_PARTITION)
    )
    graph = _build_knn_graph(
        df.sparkSession, points, min(graph_neighbours + 1, len(points))
    )
    router = fit_router(points, graph, num_partitions, seed)

    def assign_partitions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_for_routing(batches, router):
            yield batch.append_column(
                "partition", pa.array(router.home(_to_matrix(batch)))
            )

    schema = f"{vectors.schema.toDDL()}, partition long"
    indexed_df = materialize(
        vectors.mapInArrow(assign_partitions, schema), "vector-index"
    )
    return PartitionIndex(
        indexed_df, _count_by_partition(indexed_df, num_partitions), router
    )


def measure_recall_by_probes(
    index: PartitionIndex, queries: DataFrame, k: int, sample_size: int = 256
) -> np.ndarray:
    """Measure the recall of ``search`` with 1, 2, ... probes on at most ``sample_size`` queries.

    The ground truth is computed by brute force over all indexed vectors.
    """
    sample = _sample_vectors(_prepare_queries(index, queries), sample_size, seed=1)
    if not len(sample):
        return np.ones(index.router.partitions)

    def brute_force_search(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _exact_knn(sample, pa.table(batch), k).to_batches()

    ground_truth = _merge_top_k(
        index.vectors.drop("partition").mapInArrow(
            brute_force_search, _NEIGHBOURS_SCHEMA
        ),
        k,
    )
    true_partitions = index.vectors.join(broadcast(ground_truth), "vec_id").select(
        "query_id", "partition"
    )
    probe_ranks = dict(
        zip(
            sample["vec_id"].to_pylist(),
            index.router.ranking(_to_matrix(sample)).argsort(),
        )
    )
    hit_ranks = [
        probe_ranks[query_id][partition]
        for query_id, partition in true_partitions.collect()
    ] or [0]
    return np.bincount(hit_ranks, minlength=index.router.partitions).cumsum() / len(
        hit_ranks
    )


def search(
    index: PartitionIndex,
    queries: DataFrame,
    k: int,
    probes: int,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` neighbours from its ``probes`` most probable partitions.

    The result has ``query_id``, ``rank``, ``vec_id`` and ``score``, the inner product in double
    precision. Ties are broken by the smaller ``vec_id``. A query never matches its own id, and
    probes extra partitions if it would otherwise get fewer than ``k`` results. Queries are
    validated and deduplicated like indexed vectors. To mitigate skew, each partition's vectors and
    queries are split into blocks of about ``block_rows``, spreading it over many tasks.
    """
    router, sizes = index.router, index.sizes

    def route_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_for_routing(batches, router):
            ranking = router.ranking(_to_matrix(batch))
            rows_before = sizes[ranking].cumsum(axis=1) - sizes[ranking]
            probe_mask = (np.arange(router.partitions) < probes) | (rows_before <= k)
            probe_mask &= sizes[ranking] > 0
            partition_lists = to_list_array(
                ranking[probe_mask], lengths_to_offsets(probe_mask.sum(axis=1))
            )
            yield batch.append_column("partition", partition_lists)

    valid_queries = _prepare_queries(index, queries)
    routed_df = valid_queries.mapInArrow(
        route_queries, f"{valid_queries.schema.toDDL()}, partition array<long>"
    )
    probes_df = materialize(routed_df, "routed-queries").withColumn(
        "partition", explode("partition")
    )
    vector_blocks = _block_count(sizes, block_rows)
    query_blocks = _block_count(
        _count_by_partition(probes_df, router.partitions), block_rows
    )
    num_tasks = get_shuffle_partitions(queries.sparkSession)

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: Column,
        other_col: str,
        num_other_blocks: Column,
    ):
        return (
            df.withColumn(block_col, pmod(F.hash("vec_id"), num_blocks))
            .withColumn(other_col, explode(sequence(lit(0), num_other_blocks - 1)))
            .repartition(num_tasks, *_TILE_KEY)
            .groupBy(_TILE_KEY)
        )

    candidates_df = (
        group_by_tile(
            probes_df, "query_block", query_blocks, "vector_block", vector_blocks
        )
        .cogroup(
            group_by_tile(
                index.vectors,
                "vector_block",
                vector_blocks,
                "query_block",
                query_blocks,
            )
        )
        .applyInArrow(
            lambda tile_queries, tile_vectors: _exact_knn(
                tile_queries, tile_vectors, k
            ),
            _NEIGHBOURS_SCHEMA,
        )
    )
    return _merge_top_k(candidates_df, k)


def find_nearest_neighbours(
    df: DataFrame, queries: DataFrame, k: int = 20, target_recall: float = 0.95
) -> DataFrame:
    """Index ``df`` and run ``search`` with the fewest probes that reach ``target_recall``.

    Adds the ``probes`` used and the measured ``sample_recall`` as columns. The inner product is
    undefined across dimensions, so a separate index is built for each dimension, and a query is
    matched against all vectors of its own dimension.
    """
    df, queries = filter_valid_vectors(df), filter_valid_vectors(queries)
    dims = sorted(_count_by_dimension(df)) or [1]
    if len(dims) > 1:
        # Deduplicate before splitting, or a repeated id could appear once per dimension.
        df, queries = (
            materialize(_deduplicate_vectors(table), "vectors")
            for table in (df, queries)
        )
    results = []
    for dim in dims:
        matches_dim = F.size("embedding") == dim
        index = build_index(df.filter(matches_dim))
        dim_queries = queries.filter(matches_dim)
        recalls = measure_recall_by_probes(index, dim_queries, k)
        probes = int(np.searchsorted(recalls[:-1], target_recall)) + 1
        metric_cols = {
            "probes": lit(probes),
            "sample_recall": lit(float(recalls[probes - 1])),
        }
        results.append(search(index, dim_queries, k, probes).withColumns(metric_cols))
    return functools.reduce(DataFrame.union, results)


def _count_by_dimension(vectors: DataFrame) -> dict[int, int]:
    return dict(vectors.groupBy(F.size("embedding")).count().collect())


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _prepare_queries(index: PartitionIndex, queries: DataFrame) -> DataFrame:
    dim = len(index.router.direct)
    valid_queries = _deduplicate_vectors(filter_valid_vectors(queries))
    if not index.sizes.any():
        return valid_queries.limit(0)
    dim_check = assert_true(
        F.size("embedding") == dim, f"The index takes vectors of length {dim}"
    )
    return valid_queries.filter(dim_check.isNull())


def _sample_vectors(vectors: DataFrame, size: int, seed: int) -> pa.Table:
    return hash_sample(vectors, "vec_id", size, seed).toArrow()


def _build_knn_graph(
    spark: SparkSession, points: np.ndarray, num_neighbours: int
) -> np.ndarray:
    """Find the ``num_neighbours`` nearest points to each point of the bounded sample, in parallel."""
    broadcast_points = spark.sparkContext.broadcast(points)

    def add_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = nearest_points(
                broadcast_points.value[batch["id"].to_numpy()],
                broadcast_points.value,
                num_neighbours,
            )
            yield batch.append_column("nearest", pa.array(list(nearest)))

    nodes = spark.range(
        len(points), numPartitions=-(-len(points) // _GRAPH_ROWS_PER_TASK)
    )
    adjacency = (
        nodes.mapInArrow(add_neighbours, "id long, nearest array<long>")
        .toArrow()
        .sort_by("id")
    )
    broadcast_points.unpersist()
    return np.stack(adjacency["nearest"].to_numpy())


def _split_for_routing(
    batches: Iterable[pa.RecordBatch], router: Router
) -> Iterator[pa.RecordBatch]:
    """Split batches to bound the memory used by the row-by-partition score matrix."""
    batch_size = _MAX_SCORES_PER_BATCH // router.partitions + 1
    for batch in batches:
        for start in range(0, len(batch), batch_size):
            yield batch.slice(start, batch_size)


def _count_by_partition(df: DataFrame, num_partitions: int) -> np.ndarray:
    counts = dict(df.groupBy("partition").count().collect())
    return np.array([counts.get(partition, 0) for partition in range(num_partitions)])


def _block_count(rows_by_partition: np.ndarray, block_rows: int) -> Column:
    counts = ", ".join(map(str, rows_by_partition // block_rows + 1))
    return expr(f"array({counts})[int(`partition`)]")


def _merge_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    """Merge each query's candidate lists. Spark prunes to the top ``k`` before the shuffle."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        candidates_df.select("query_id", inline(arrays_zip("vec_id", "score")))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _to_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = pa.table(table)["embedding"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(table), -1)


def _exact_knn(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Return one row per query with its exact top ``k`` neighbours in ``vectors``."""
    empty = np.empty(0, np.int64)
    results = [_build_neighbours_table(empty, empty, np.empty(0), empty)]
    if len(queries) and len(vectors):
        ids, matrix = _cap_duplicate_vectors(vectors.sort_by("vec_id"), k + 1)
        batch_size = _MAX_SCORES_PER_BATCH // len(ids) + 1
        for start in range(0, len(queries), batch_size):
            results.append(
                _compute_top_k(queries.slice(start, batch_size), ids, matrix, k)
            )
    return pa.concat_tables(results)


def _cap_duplicate_vectors(
    vectors: pa.Table, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the first ``max_copies`` of each vector. Duplicates tie, so later ones never rank."""
    matrix = _to_matrix(vectors)
    row_bytes = matrix.view(f"V{matrix[0].nbytes}").ravel()
    _, group_ids, group_sizes = np.unique(
        row_bytes, return_inverse=True, return_counts=True
    )
    keep_idx = np.argsort(group_ids, kind="stable")[
        concat_ranges(0, group_sizes) < max_copies
    ]
    return vectors["vec_id"].to_numpy()[keep_idx], matrix[keep_idx]


def _compute_top_k(
    queries: pa.Table, ids: np.ndarray, matrix: np.ndarray, k: int
) -> pa.Table:
    query_ids = queries["vec_id"].to_numpy()
    query_matrix = _to_matrix(queries)
    not_self = query_ids[:, None] != ids
    approx_scores = np.where(not_self, query_matrix @ matrix.T, -np.inf)
    # Matmul rounding depends on position, so it only selects candidates, within an error tolerance.
    # These are rescored in a fixed summation order, so that identical vectors tie across tasks.
    tolerance = (
        4
        * query_matrix.shape[1]
        * np.finfo(float).eps
        * np.abs(query_matrix)
        @ np.abs(matrix).max(axis=0)
    )
    kth = max(len(ids) - k, 0)
    threshold = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
    query_idx, vector_idx = np.nonzero(not_self & (approx_scores >= threshold[:, None]))
    scores = functools.reduce(
        np.add, (a[query_idx] * b[vector_idx] for a, b in zip(query_matrix.T, matrix.T))
    )

    candidate_counts = np.bincount(query_idx, minlength=len(query_matrix))
    top_idx = np.lexsort((ids[vector_idx], -scores, query_idx))[
        concat_ranges(0, candidate_counts) < k
    ]
    return _build_neighbours_table(
        query_ids,
        ids[vector_idx[top_idx]],
        scores[top_idx],
        np.minimum(candidate_counts, k),
    )


def _build_neighbours_table(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, counts: np.ndarray
) -> pa.Table:
    offsets = lengths_to_offsets(counts)
    list_cols = {
        "vec_id": to_list_array(ids, offsets),
        "score": to_list_array(scores, offsets),
    }
    return pa.table({"query_id": query_ids, **list_cols})
