"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (LSH).

A covering family (Pagh, 2016) assigns each bit a non-zero vector of radius + 1 bits. Each such
vector v also defines a mask: the bits whose vectors have an odd inner product with v. Any
``radius`` vectors are orthogonal to some v, so two fingerprints within the radius match under at
least one mask. There are no false negatives.

Buckets that are too large for one task are split recursively, using a covering family over the
bits their mask excludes, until all buckets fit the size limit. This preserves the guarantee.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    min_by,
    size,
    struct,
    xxhash64,
)

from opstally.llm.corpus import select_texts
from opstally.operators.components import (
    LINK_SCHEMA,
    contracted,
    find_connected_components,
)
from opstally.operators.joins import skew_join
from opstally.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

HASH_SEED = 42
_BUCKET_KEYS = ["mask", "key"]
_SHINGLE_BATCH_SIZE = 1 << 15


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and a 64-bit SimHash ``fingerprint`` for every row.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles,
    counting duplicates, after ASCII lowercasing. A text with fewer than ``shingle_words`` words is
    treated as a single shingle. Null texts and texts without words have fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                _compute_simhash(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": pa.array(fingerprints, pa.int64()),
                }
            )

    binary_df = select_texts(docs).withColumn("text", col("text").cast("binary"))
    return binary_df.mapInArrow(fingerprint_batches, "doc_id long, fingerprint long")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, bucket_size: int = 1024
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. All texts without words therefore form one
    group. Duplicate rows are preserved, and rows that share a ``doc_id`` may be in different groups
    if their texts differ. ``bucket_size`` only affects how the work is partitioned, not the result.
    """
    fingerprints_df = materialize(
        compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    return group_fingerprints(fingerprints_df, radius, bucket_size)


def group_fingerprints(
    fingerprints_df: DataFrame, radius: int = 3, bucket_size: int = 1024
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``."""
    if not 0 <= radius <= 8 or bucket_size < 2**radius:
        raise ValueError(
            "The radius must lie in 0..8, and a bucket must hold 2^radius rows"
        )
    nodes_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        "distinct-fingerprints",
    )
    components_df = find_connected_components(
        _build_similarity_edges(nodes_df, radius, bucket_size)
    )
    groups_df = nodes_df.join(components_df, "node", "left").select(
        "fingerprint", coalesce("root", "node").alias("component_id")
    )
    joined_df = skew_join(
        fingerprints_df, groups_df, ["fingerprint"], spread=["doc_id"], how="inner"
    )
    return joined_df.select("doc_id", "fingerprint", "component_id")


def deduplicate_by_group(docs: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Keep one unmodified row per group: the one with the smallest ``doc_id``.

    Ties are broken by a content hash, so the result is deterministic across retries and reruns.
    """
    canonical_ids_df = groups_df.filter("doc_id = component_id").select("doc_id")
    candidates_df = docs.select("doc_id", struct("*").alias("row")).join(
        canonical_ids_df, "doc_id", "left_semi"
    )
    canonical_row = min_by("row", xxhash64(col("row").cast("string")))
    return (
        candidates_df.groupBy("doc_id").agg(canonical_row.alias("row")).select("row.*")
    )


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return a covering family of signed 64-bit masks that extend ``base_mask``.

    For any ``radius`` bits outside ``base_mask``, at least one mask excludes all of them.
    """
    # Put unit vectors first so that every mask gains a bit even when few free bits remain.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [
        bit for bit in [*(1 << k for k in range(63)), -(1 << 63)] if not base_mask & bit
    ]
    return [
        base_mask
        + sum(
            bit
            for bit, bit_vector in zip(free_bits, cycle(vectors))
            if (bit_vector & v).bit_count() % 2
        )
        for v in vectors
    ]


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    # On bytes, ``lower`` and ``split`` only handle ASCII letters and ASCII whitespace.
    words = text.lower().split()
    shingles = zip(
        *[islice(words, k, None) for k in range(min(shingle_words, len(words)))]
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while (chunk := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")).size:
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += chunk.size
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def _build_similarity_edges(
    nodes_df: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Return edges connecting all nodes whose fingerprints are within the Hamming radius."""
    initial_masks = array(
        *[lit(mask).cast("long") for mask in build_covering_masks(radius)]
    )
    masked_df = nodes_df.withColumn("mask", explode(initial_masks))
    small_bucket_dfs = []
    while True:
        entries_df = masked_df.withColumn("key", expr("fingerprint & mask"))
        bucket_sizes_df = entries_df.groupBy(_BUCKET_KEYS).count()
        oversized_df = materialize(
            bucket_sizes_df.filter(col("count") > bucket_size), "crowded-buckets"
        )
        small_bucket_dfs.append(
            entries_df.join(oversized_df, _BUCKET_KEYS, "left_anti")
        )
        masks = [row.mask for row in oversized_df.select("mask").distinct().collect()]
        if not masks:
            break
        masked_df = _expand_masks(
            entries_df.join(oversized_df, _BUCKET_KEYS, "left_semi"), masks, radius
        )

    buckets_df = (
        functools.reduce(DataFrame.unionByName, small_bucket_dfs)
        .groupBy(_BUCKET_KEYS)
        .agg(collect_list(struct("fingerprint", "node")).alias("members"))
        .filter(size("members") > 1)
        .select("members")
    )
    return buckets_df.mapInArrow(
        lambda batches: contracted(_find_near_pairs(batches, radius)), LINK_SCHEMA
    )


def _expand_masks(entries_df: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Replace each entry's mask with the covering family that extends it.

    Each expansion roughly halves the free bits, so the radius alone bounds the number of masks.
    """
    mask_pairs = [
        (mask, child_mask)
        for mask in masks
        for child_mask in build_covering_masks(radius, mask)
    ]
    mask_lookup_df = entries_df.sparkSession.createDataFrame(
        pa.table(
            [pa.array(column, pa.int64()) for column in zip(*mask_pairs)],
            names=["mask", "wider"],
        )
    )
    expanded_df = entries_df.join(broadcast(mask_lookup_df), "mask")
    return materialize(
        expanded_df.selectExpr("fingerprint", "node", "wider AS mask").distinct(),
        "crowded-entries",
    )


def _find_near_pairs(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        bucket_ids = np.append(batch["members"].value_parent_indices(), -1)
        fingerprints, nodes = (
            field.to_numpy() for field in batch["members"].flatten().flatten()
        )
        left, offset = np.arange(len(nodes)), 1
        while (left := left[bucket_ids[left] == bucket_ids[left + offset]]).size:
            matches = left[
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[left + offset]).view("u8")
                )
                <= radius
            ]
            yield np.stack([nodes[matches], nodes[matches + offset]])
            offset += 1
