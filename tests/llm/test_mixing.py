import math
import random
import struct
from bisect import bisect
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, batched

import pytest
import xxhash

from opstally.llm import mixing, queries
from tests.llm.corpora import make_documents, make_edge_case_documents
from tests.support import (
    LARGE_DATA_CONFIG,
    collect_records,
    session_settings,
    collect_tuples,
)

SIZES_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def test_weights_cycle_by_code_point_with_null_last(spark):
    sources = [None, "b", "B", "é", "b10", "b2"]
    sizes = spark.createDataFrame([(1, source, 1) for source in sources], SIZES_SCHEMA)
    expected = {"B": 1, "b": 2, "b10": 3, "b2": 1, "é": 2, None: 3}
    assert dict(collect_tuples(mixing.assign_cyclic_weights(sizes))) == expected


def test_excess_from_capped_sources_is_redistributed_iteratively(spark):
    source_sizes = {
        "tiny": 10,
        "small": 80,
        "large": 500,
        None: 400,
        "empty": 0,
        "unwanted": 10,
    }
    sizes = spark.createDataFrame(
        [(1, *item) for item in source_sizes.items()], SIZES_SCHEMA
    )
    weights = {
        "tiny": 4.0,
        "small": 2.0,
        "large": 1.0,
        None: 3.0,
        "empty": 2.0,
        "absent": 9.0,
    }
    targets = mixing.compute_source_targets(
        sizes, spark.createDataFrame(weights.items(), WEIGHTS_SCHEMA)
    )
    expected = {
        "tiny": 30,
        "small": 240,
        "large": 182.5,
        None: 547.5,
        "empty": 0,
        "unwanted": 0,
    }
    assert dict(collect_tuples(targets, "source", "target")) == expected


def reference_targets(totals, weights):
    capped = {}
    while True:
        remaining = sum(totals.values()) - sum(capped.values())
        uncapped_weight = sum(weights[name] for name in totals if name not in capped)
        shares = {
            name: remaining * weights[name] / uncapped_weight
            for name in totals
            if name not in capped
        }
        newly_capped = {
            name: 3 * totals[name] for name in shares if shares[name] > 3 * totals[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def spark_xxhash64(*values):
    """Reproduce Spark's ``xxhash64`` over a leading seed value of 0 followed by the packed values."""
    digest = 42
    for value in struct.pack("<i", 0), *values:
        digest = xxhash.xxh64_intdigest(value, digest)
    return digest - (digest >> 63 << 64)


def reference_mixture(rows, targets, block_size):
    """Map each (slot, offset) to its word, assigning slots with the van der Corput sequence."""
    weights = {name: int(target + 0.5) for name, target in sorted(targets.items())}
    total = sum(weights.values())
    slots_by_source = defaultdict(list)
    for slot in range(math.ceil(total / block_size)):
        point = sum(
            Fraction(int(bit), 2 << i) for i, bit in enumerate(reversed(f"{slot:b}"))
        )
        slots_by_source[
            list(weights)[bisect(list(accumulate(weights.values())), point * total)]
        ].append(slot)
    words_by_position = {}
    for name, slots in slots_by_source.items():
        source_docs, stream = [
            (doc_id, size) for doc_id, source, size in rows if source == name
        ], []
        for epoch in range(3):
            source_docs.sort(
                key=lambda doc: spark_xxhash64(
                    struct.pack("<i", epoch), struct.pack("<q", doc[0])
                )
            )
            stream += [
                (name, doc_id, epoch, i)
                for doc_id, size in source_docs
                for i in range(size)
            ]
        blocks, key = (
            list(batched(stream, block_size))[: len(slots)],
            f'["{name}"]'.encode(),
        )
        block_hashes = [
            spark_xxhash64(key, struct.pack("<q", n)) for n in range(len(blocks))
        ]
        order = sorted(
            range(len(blocks)),
            key=lambda n: (3 * n * block_size // len(stream), block_hashes[n]),
        )
        for slot, block_index in zip(slots, order):
            words_by_position |= {
                (slot, offset): word for offset, word in enumerate(blocks[block_index])
            }
    return words_by_position


def explode_word_positions(mixture):
    return sorted(
        (
            (segment.slot, segment.offset + i),
            (segment.source, segment.doc_id, segment.epoch, segment.start + i),
        )
        for segment in mixture.collect()
        for i in range(segment.length)
    )


def test_targets_and_word_positions_match_reference(spark):
    rng = random.Random(1)
    rows = [
        (n, rng.choice("a" * 12 + "bbbbbbccd"), rng.randint(0, 90)) for n in range(900)
    ]
    sizes = spark.createDataFrame(rows, SIZES_SCHEMA)
    weights = {"a": 2.0, "b": 4.0, "c": 2.0, "d": 3.0}
    totals = {
        name: sum(size for _, source, size in rows if source == name)
        for name in weights
    }
    expected = reference_targets(totals, weights)
    targets = mixing.compute_source_targets(
        sizes, spark.createDataFrame(weights.items(), WEIGHTS_SCHEMA)
    )
    assert dict(collect_tuples(targets, "source", "target")) == pytest.approx(expected)

    words = explode_word_positions(mixing.build_mixture(sizes, targets, block_size=32))
    assert words == sorted(reference_mixture(rows, expected, 32).items())
    with session_settings(spark, LARGE_DATA_CONFIG):
        assert (
            explode_word_positions(
                mixing.build_mixture(sizes.repartition(5), targets, block_size=32)
            )
            == words
        )

    assert Counter(word[0] for _, word in words) == pytest.approx(expected, abs=4 * 32)
    source_order = [word[0] for (_, offset), word in words if not offset]
    share = expected["b"] / sum(totals.values())
    for length in range(len(source_order)):
        assert abs(source_order[:length].count("b") - length * share) < 4


def test_block_size_scales_with_smallest_target_and_bounds_slot_count(spark):
    def get_block_size(*targets):
        rows = [(float(target),) for target in targets]
        return mixing.choose_block_size(spark.createDataFrame(rows, "target double"))

    assert [
        get_block_size(),
        get_block_size(0, 5_120, 9_000),
        get_block_size(3, 2**26),
        get_block_size(1e9, 1e12),
    ] == [1, 10, 64, 1024]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    sizes, targets, mixture = queries.build_cyclic_mixture(docs)
    assert dict(collect_tuples(targets, "source", "target")) == {
        None: 0,
        "web": 119_880,
        "books": 420,
    }
    actual = collect_records(
        mixing.with_amounts_taken(sizes, mixture).orderBy("doc_id")
    )
    assert [row["size"] for row in actual] == [0, 0, 0, 120_000, 160, 70, 70]
    assert [(row["taken"], row["first_slot"]) for row in actual[:3]] == [(0, None)] * 3
    assert actual[3]["taken"] + actual[4]["taken"] == pytest.approx(119_880, abs=4)
    assert all(206 <= row["taken"] <= 210 for row in actual[5:])
    ordered_ids = [
        row["doc_id"] for row in collect_records(mixing.order_by_mixture(docs, mixture))
    ]
    assert Counter(ordered_ids) - Counter({4: 2}) == {3: 1, 6: 3, 2**62: 3}
    first_slots = {row["doc_id"]: row["first_slot"] for row in actual}
    assert list(dict.fromkeys(ordered_ids)) == sorted(
        set(ordered_ids), key=first_slots.get
    )
    assert not collect_records(
        queries.compute_mixture_amounts(make_documents(spark, []))
    )


def test_job_meets_source_targets_within_tolerance(spark, sample_dir):
    taken_by_source = Counter()
    targets = {}
    total_size = 0
    for row in collect_records(queries.source_mix(spark, sample_dir)):
        assert 0 <= row["taken"] <= 3 * row["size"]
        assert (row["first_slot"] is None) == (row["taken"] == 0)
        taken_by_source[row["source"]] += row["taken"]
        targets[row["source"]] = row["target"]
        total_size += row["size"]
    assert taken_by_source == pytest.approx(targets, rel=0.01)
    assert sum(targets.values()) == pytest.approx(total_size)
