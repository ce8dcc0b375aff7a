import math
import zlib
from collections import Counter

import numpy as np
import pytest

from opstally.llm import packing, queries
from opstally.llm.grouping_ga import Island
from opstally.llm.tokenizing import tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS_WITH_IDS,
    make_documents,
    make_edge_case_documents,
    reference_token_ids,
    load_reference_tokenizer,
)
from tests.support import (
    LARGE_DATA_CONFIG,
    read_rows,
    collect_records,
    session_settings,
)


def generate_triplet_lengths(n_bins, seed=0):
    """Generate lengths that exactly fill ``n_bins`` bins of 1000 but that best-fit decreasing packs suboptimally."""
    rng = np.random.default_rng(seed)
    first = rng.integers(380, 490, n_bins)
    second = rng.integers(250, (1000 - first) // 2)
    return np.concatenate([first, second, 1000 - first - second])


def best_fit_decreasing(lengths, capacity):
    free_spaces = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (space for space in free_spaces if space >= length), default=None
        )
        if best_fit is not None:
            free_spaces.remove(best_fit)
        free_spaces.append((best_fit or capacity) - length)
    return len(free_spaces)


def count_sequences(rows, capacity):
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def reference_chunks(rows, capacity):
    tokenizer = load_reference_tokenizer(queries.BYTE_TOKENIZER_FILE)
    for doc_id, text, *_ in rows:
        token_ids = np.array(reference_token_ids(tokenizer, text), "<u4")
        starts = [
            0,
            *range((len(token_ids) - 1) % capacity + 1, len(token_ids), capacity),
        ]
        for piece_index, chunk in enumerate(np.split(token_ids, starts[1:])):
            yield doc_id, piece_index, starts[piece_index], len(chunk), chunk.tobytes()


def test_crossover_assigns_each_item_once_and_inherits_whole_bins():
    lengths = generate_triplet_lengths(20)
    island = Island(lengths, 1000, [1])
    greedy_parent = island.founders(1)[0]
    optimal_parent = np.arange(60) % 20
    assert greedy_parent.max() + 1 == best_fit_decreasing(lengths, 1000)
    for _ in range(50):
        child = island.crossover(greedy_parent, optimal_parent)
        bin_loads = np.bincount(child, lengths)
        assert 0 < bin_loads.min() and bin_loads.max() <= 1000
        assert (np.ptp(child.reshape(3, 20), axis=0) == 0).any()


def optimal_bin_count(lengths, capacity):
    """Return the minimum bin count by dynamic programming, minimizing (bins, last bin load) per subset."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(lengths)):
        predecessors = [
            (best[subset ^ 1 << i], n) for i, n in enumerate(lengths) if subset >> i & 1
        ]
        same_bin_states = [
            (bins, load + n) for (bins, load), n in predecessors if load + n <= capacity
        ]
        best.append(
            min(same_bin_states + [(bins + 1, n) for (bins, _), n in predecessors])
        )
    return best[-1][0]


def test_genetic_algorithm_finds_optimum_for_small_inputs():
    rng, n_improved = np.random.default_rng(0), 0
    for seed in range(12):
        lengths = (
            generate_triplet_lengths(4, seed)
            if seed % 2
            else rng.integers(150, 600, 12)
        )
        island = Island(lengths, 1000, [seed])
        optimum = optimal_bin_count(lengths.tolist(), 1000)
        assert island.cost(island.evolve(island.founders(8), 8, 400)[0])[0] == optimum
        n_improved += optimum < best_fit_decreasing(lengths, 1000)
    assert n_improved


def test_island_model_beats_best_fit_decreasing_and_is_deterministic(spark):
    lengths = generate_triplet_lengths(90).tolist()
    rows = [
        (doc_id, 0, length, "extra", "extra") for doc_id, length in enumerate(lengths)
    ]
    schema = "doc_id long, piece int, length long, row_id string, offset string"
    pieces = spark.createDataFrame(rows, schema)
    config = packing.EvolutionConfig(shard_pieces=140)
    actual = collect_records(
        packing.pack_pieces(pieces, 1000, config).orderBy("doc_id")
    )
    assert [(row["length"], row["row_id"]) for row in actual] == [
        (n, "extra") for n in lengths
    ]
    assert count_sequences(actual, 1000) <= 96 < best_fit_decreasing(lengths, 1000)
    with session_settings(spark, LARGE_DATA_CONFIG):
        rerun_df = packing.pack_pieces(pieces.repartition(5), 1000, config)
        assert collect_records(rerun_df.orderBy("doc_id")) == actual


def test_rejects_piece_exceeding_capacity(spark):
    pieces = spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long")
    with pytest.raises(ValueError, match="between 1 and 8"):
        packing.pack_pieces(pieces, 8)


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    path = tokenizer_path(queries.BYTE_TOKENIZER_FILE)
    packed_df = packing.pack_pieces(
        packing.tokenize_and_split(make_edge_case_documents(spark), path, end_id=2)
    )
    rows = collect_records(packed_df)
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_records(packing.assemble_sequences(packed_df))
    }
    assert count_sequences(rows, 1024) == len(sequences)

    def read_piece(row):
        token_bytes = sequences[row["sequence_id"]][4 * row["offset"] :][
            : 4 * row["length"]
        ]
        return row["doc_id"], row["piece"], row["start"], row["length"], token_bytes

    assert sorted(map(read_piece, rows)) == sorted(
        reference_chunks(EDGE_CASE_ROWS_WITH_IDS, 1024)
    )
    assert not collect_records(
        packing.pack_pieces(queries.build_checksummed_pieces(make_documents(spark, [])))
    )


def test_document_at_exact_capacity_is_not_split(spark):
    docs = make_documents(spark, [(1, " a" * 1023), (2, " a" * 1024), (3, " a" * 2047)])
    actual = collect_records(
        queries.build_checksummed_pieces(docs).orderBy("doc_id", "piece")
    )
    assert [row["length"] for row in actual] == [1024, 1, 1024, 1024, 1024]


def test_job_packs_within_one_percent_of_lower_bound(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    expected = sorted(
        (*metadata, zlib.crc32(token_bytes))
        for *metadata, token_bytes in reference_chunks(rows, 1024)
    )
    actual = collect_records(queries.packed_pieces(spark, sample_dir))
    assert sorted(tuple(row.values())[:5] for row in actual) == expected
    lower_bound = math.ceil(sum(row["length"] for row in actual) / 1024)
    assert count_sequences(actual, 1024) <= 1.01 * lower_bound


def test_invalid_utf8_bytes_are_tokenized_as_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    (piece,) = collect_records(queries.build_checksummed_pieces(docs))
    assert piece["ids"] == next(reference_chunks([(1, "a\ufffdb")], 1024))[-1]
