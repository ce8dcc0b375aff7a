import numpy as np
import pytest

from opstally.llm import neighbours, queries, routing
from tests.llm.corpora import with_conflicting_columns
from tests.support import read_rows, collect_records, collect_tuples

SCHEMA = "vec_id long, embedding array<double>"


def generate_clustered_vectors(n_vectors, n_clusters=16):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(n_clusters, 24))
    return centroids[np.arange(n_vectors) % n_clusters] + 0.3 * rng.normal(
        size=(n_vectors, 24)
    )


def brute_force_neighbours(vectors, query_ids, k):
    for query_id in query_ids:
        scores = [(vectors[query_id] * candidate).cumsum()[-1] for candidate in vectors]
        ranked_ids = sorted(
            set(range(len(vectors))) - {query_id},
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )
        for rank, vec_id in enumerate(ranked_ids[:k], start=1):
            yield query_id, rank, vec_id, scores[vec_id]


def recall(result_df, expected):
    expected_matches = {
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    }
    return len(
        expected_matches & collect_tuples(result_df, "query_id", "vec_id", "score")
    ) / len(expected_matches)


def test_graph_partitions_are_balanced_and_preserve_clusters():
    points = routing.normalize_vectors(generate_clustered_vectors(1_600))
    graph = routing.nearest_points(points, points, 8)
    partition_ids = routing.balanced_partition(graph, 4, np.random.default_rng(0))
    assert np.bincount(partition_ids).max() <= 1.05 * 400
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.9


def test_clustered_vectors_with_varying_norms_need_few_probes(spark):
    vectors = generate_clustered_vectors(2_000) * np.random.default_rng(1).uniform(
        0.8, 1.25, (2_000, 1)
    )
    vectors_df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    result_df = neighbours.find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 51 = 0"), k=10
    )
    assert (
        recall(result_df, brute_force_neighbours(vectors, range(0, 2_000, 51), 10))
        >= 0.95
    )
    assert result_df.first().probes <= 12


def test_partition_count_scales_with_rows_and_is_capped_by_sample_size(spark):
    vectors_df = spark.createDataFrame(
        enumerate(generate_clustered_vectors(2_000).tolist()), SCHEMA
    )
    for n_rows, sample_size, n_partitions in (
        (500, 4_000, 5),
        (2_000, 4_000, 20),
        (2_000, 320, 10),
    ):
        index = neighbours.build_index(
            vectors_df.filter(f"vec_id < {n_rows}"),
            100,
            least_partitions=2,
            sample_size=sample_size,
        )
        assert (len(index.sizes), index.sizes.sum()) == (n_partitions, n_rows)


@pytest.mark.usefixtures("as_if_large")
def test_exhaustive_blockwise_search_with_duplicates_matches_brute_force(spark):
    vectors = generate_clustered_vectors(400)
    vectors[::3] = vectors[0]
    vectors_df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    index = neighbours.build_index(vectors_df, sample_size=200)
    assert index.sizes.sum() == 400
    result_df = neighbours.search(
        index, vectors_df.filter("vec_id % 5 = 0"), k=7, probes=99, block_rows=30
    )
    assert collect_tuples(result_df) == set(
        brute_force_neighbours(vectors, range(0, 400, 5), 7)
    )


def test_handles_edge_case_rows(spark):
    unusable_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
        [1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 5.0]),
        (1, [2.0, 5.0]),
        (2, [2.0, -1.0]),
        (3, [-3.0, 1.0]),
    ]
    rows += [(None, [9.0, 9.0]), *enumerate(unusable_vectors, start=4)]
    vectors_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    result_df = neighbours.find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id > 3")
    )
    assert collect_tuples(result_df, "query_id", "rank", "vec_id", "score") == {
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -3.0),
    }
    for small_df in vectors_df.limit(0), vectors_df.filter("vec_id = 0"):
        assert not collect_records(
            neighbours.find_nearest_neighbours(small_df, small_df)
        )


def test_search_only_compares_vectors_of_the_same_dimension(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 5.0]), (2, [3.0, 1.0]), (3, [2.0]), (4, [-3.0])]
    vectors_df = spark.createDataFrame([*rows, (1, [9.0])], SCHEMA)
    result_df = neighbours.find_nearest_neighbours(vectors_df, vectors_df, k=1)
    assert collect_tuples(result_df, "query_id", "vec_id", "score") == {
        (0, 2, 3.0),
        (1, 2, 11.0),
        (2, 1, 11.0),
        (3, 4, -6.0),
        (4, 3, -6.0),
    }
    with pytest.raises(ValueError, match=r"lengths \[1, 2\]"):
        neighbours.build_index(vectors_df)


def test_job_meets_recall_target(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    expected = brute_force_neighbours(vectors, range(0, len(rows), 20), 20)
    assert recall(queries.nearest_embeddings(spark, sample_dir), expected) >= 0.9
