import itertools
import random

import numpy as np
import pytest
import xxhash

from opstally.llm import queries, simhash
from opstally.operators import components
from tests.llm.corpora import (
    EDGE_CASE_ROWS_WITH_IDS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import read_rows, collect_records, collect_tuples


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, radius=3):
    values = np.array(list(fingerprints.values()), np.uint64)
    component_ids = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                within_radius = (
                    np.bitwise_count(values ^ np.uint64(fingerprints[node])) <= radius
                )
                stack += itertools.compress(fingerprints, within_radius)
    return component_ids


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_some_mask_excludes_all_differing_bits_within_hamming_radius(radius):
    masks = simhash.build_covering_masks(radius)
    for bits in itertools.combinations(range(64), radius):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


def test_refined_masks_cover_remaining_bits_and_strictly_extend_parent():
    mask = simhash.build_covering_masks(3)[4]
    while len(unmasked_bits := [bit for bit in range(64) if not mask >> bit & 1]) > 3:
        refined_masks = simhash.build_covering_masks(3, mask)
        assert all(
            refined & mask == mask and refined != mask for refined in refined_masks
        )
        for bits in itertools.combinations(unmasked_bits, 3):
            assert any(
                not refined & sum(1 << bit for bit in bits) for refined in refined_masks
            )
        mask = min(refined_masks, key=lambda refined: (refined % 2**64).bit_count())


def test_fingerprints_match_reference(spark):
    texts = [
        "One",
        "one\x0bTWO",
        "a b c d",
        "a b c a b c a",
        "É\u00a0é x y",
        generate_text(1, 500),
    ]
    actual = dict(
        collect_tuples(
            simhash.compute_fingerprints(make_documents(spark, list(enumerate(texts))))
        )
    )
    assert [actual[doc_id] % 2**64 for doc_id in range(len(texts))] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("bucket_size", [8, 1024])
def test_clustered_and_chained_fingerprints_match_brute_force(spark, bucket_size):
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    chain_value = rng.getrandbits(64)
    values = []
    for _ in range(250):
        values.append(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        )
        chain_value ^= sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([3] * 20 + [4]))
        )
        values.append(chain_value)
    fingerprints = dict(zip(rng.sample(range(10_000), len(values)), values))
    signed_rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints.items()
    ]
    fingerprints_df = spark.createDataFrame(
        signed_rows, "doc_id long, fingerprint long"
    )
    groups = simhash.group_fingerprints(fingerprints_df, bucket_size=bucket_size)
    assert dict(
        collect_tuples(groups, "doc_id", "component_id")
    ) == reference_components(fingerprints)


@pytest.mark.usefixtures("as_if_large")
def test_long_shuffled_path_forms_one_connected_component(spark):
    nodes = random.Random(3).sample(range(5, 2_000), 1_500)
    edges = [(max(pair), min(pair)) for pair in itertools.pairwise(nodes)]
    roots = components.find_connected_components(
        spark.createDataFrame(edges, components.LINK_SCHEMA)
    )
    assert collect_tuples(roots) == {
        (node, min(nodes)) for node in nodes if node != min(nodes)
    }


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    groups = simhash.find_near_duplicate_groups(docs)
    actual = collect_records(groups.orderBy("doc_id"))
    assert [row["component_id"] for row in actual] == [-5, -5, -5, 3, 4, 4, 6, 6]
    expected = [plain_fingerprint(row[1]) for row in EDGE_CASE_ROWS_WITH_IDS]
    assert [row["fingerprint"] % 2**64 for row in actual] == expected
    deduplicated_rows = collect_records(simhash.deduplicate_by_group(docs, groups))
    assert sorted(row["doc_id"] for row in deduplicated_rows) == [-5, 3, 4, 6]
    assert not collect_records(
        simhash.find_near_duplicate_groups(make_documents(spark, []))
    )


def test_duplicate_id_tie_break_is_independent_of_row_order(spark):
    def deduplicate(*sources):
        rows = [(1, "one and the same text", source) for source in sources]
        docs = spark.createDataFrame(
            rows, "doc_id long, text string, source string"
        ).coalesce(1)
        return collect_records(simhash.deduplicate_by_group(docs, groups))

    groups = spark.sql("SELECT 1L AS doc_id, 1L AS component_id")
    [row] = deduplicate("web", "books", None)
    assert deduplicate(None, "books", "web") == [row]


def test_job_matches_brute_force(spark, sample_dir):
    rows = read_rows(sample_dir, "documents")
    fingerprints = {row["doc_id"]: plain_fingerprint(row["text"]) for row in rows}
    expected = {
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_components(fingerprints).items()
    }
    assert collect_tuples(queries.simhash_groups(spark, sample_dir)) == expected
