"""Exact n-gram (phrase) counts for a corpus, using one FM-index per shard.

Each task groups its texts into single-language shards of a few megabytes, indexes each shard, and
enumerates its distinct phrases and counts. A phrase that is rare in each shard can be frequent in
the corpus, so nothing is pruned before aggregation. Phrases are bucketed by a hash of their full
text, which avoids skew from common words, and each language gets enough buckets for each to fit
in memory. There are about two phrases per word of input, so they are shuffled as compressed
blocks, one per shard and bucket, instead of as individual rows.
"""

from __future__ import annotations

import functools
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise, repeat
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from opstally.llm.batches import (
    to_binary_array,
    flatten_bytes,
    split_batches,
    lengths_to_offsets,
)
from opstally.llm.corpus import select_texts
from opstally.llm.fm_index import SEPARATOR, BidirectionalIndex
from opstally.operators.joins import skew_join
from opstally.runtime import (
    materialize,
    register_pickle_by_value,
    get_shuffle_partitions,
)

register_pickle_by_value(__name__)

UNKNOWN_LANGUAGE = "und"
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_DELIMITERS = b" \t"

_IS_PHRASE_DELIMITER = np.isin(np.arange(256), list(PHRASE_DELIMITERS))
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(PHRASE_DELIMITERS + WORD_DELIMITERS))
_BATCH_BYTES = 1 << 20
_BUCKETS_PER_TASK = 8
_SLICES_PER_BUCKET = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# ``fan_out`` is the number of buckets that one pass partitions a language's phrases into.
_SHUFFLE_BLOCK_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "fan_out": pa.int64(),
        "bucket": pa.int64(),
        "phrases": pa.binary(),
        "counts": pa.binary(),
    }
)
_BucketKey = tuple[str, int, int]


class _PhraseCounts(NamedTuple):
    """Phrase counts. Each row of ``words`` holds 1-based ``vocabulary`` indices, zero-padded."""

    vocabulary: pa.Array
    words: np.ndarray
    counts: np.ndarray


def count_phrases(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 1,
    shard_bytes: int = 6 << 20,
    max_fan_out: int = 8192,
) -> DataFrame:
    """Count the phrases that occur at least ``min_count`` times in a language.

    Returns ``lang``, ``phrase`` and ``count``. A-Z are lowercased. Words are split on
    ``WORD_DELIMITERS``, and phrases end at ``PHRASE_DELIMITERS`` or the end of a text. A phrase is
    up to ``max_words`` words joined by spaces; overlapping occurrences all count. The empty phrase
    holds the language's total word count. A null language maps to ``und``, null and empty texts
    are ignored, a text is never split across shards, and duplicate rows are all counted.

    Each shard and bucket corresponds to about ``shard_bytes`` of text. If a language needs more
    than ``max_fan_out`` buckets, phrases are shuffled in multiple passes to keep the blocks large.
    Neither setting affects the result.
    """
    language = make_valid_utf8(coalesce(col("lang"), lit(UNKNOWN_LANGUAGE)))
    texts = select_texts(docs, language.alias("lang"))
    num_buckets = floor(F.sum(octet_length("text")) / shard_bytes) + 1
    sizes = materialize(
        texts.groupBy("lang").agg(num_buckets.alias("buckets")), "language-sizes"
    )
    max_buckets, total_buckets = sizes.agg(F.max("buckets"), F.sum("buckets")).first()
    num_passes = max(math.ceil(math.log(max_buckets or 1, max_fan_out)), 1)
    num_tasks = max(
        (total_buckets or 0) // _BUCKETS_PER_TASK,
        get_shuffle_partitions(docs.sparkSession),
    )
    fan_outs = sizes.select(
        "lang", ceil(F.pow("buckets", 1 / num_passes)).alias("fan_out")
    )

    index_fn = functools.partial(
        _index_shards, max_words=max_words, shard_bytes=shard_bytes
    )
    schema = from_arrow_schema(_SHUFFLE_BLOCK_SCHEMA)
    blocks = skew_join(texts, fan_outs, ["lang"], spread=["doc_id"]).mapInArrow(
        index_fn, schema
    )
    for seed in range(1, num_passes):
        # Salt the key: before the last pass, buckets are too large for one task and can be split.
        salt = pmod(
            xxhash64("phrases"), math.ceil(max_buckets ** (1 - seed / num_passes))
        )
        salted = blocks.repartition(num_tasks, "lang", "bucket", salt)
        repartition_fn = functools.partial(
            _repartition_buckets, seed=seed, held_bytes=4 * shard_bytes
        )
        blocks = salted.sortWithinPartitions("lang", "bucket").mapInArrow(
            repartition_fn, schema
        )
    bucketed = blocks.repartition(num_tasks, "lang", "bucket").sortWithinPartitions(
        "lang", "bucket"
    )
    sum_fn = functools.partial(_sum_buckets, min_count=min_count)
    return bucketed.mapInArrow(sum_fn, "lang string, phrase string, count long")


def _count_shard_phrases(text: bytes, max_words: int) -> _PhraseCounts:
    """Count the distinct phrases of a lowercased text using an FM-index."""
    ids, vocabulary = _encode_words(np.frombuffer(text, np.uint8))
    words = [np.zeros((1, max_words), np.int32)]
    counts = [[np.count_nonzero(ids != SEPARATOR)]]
    for length, ngrams in enumerate(BidirectionalIndex(ids, max_words).phrases(), 1):
        words.append(np.pad(ngrams.words, [(0, 0), (0, max_words - length)]))
        counts.append(ngrams.counts)
    return _PhraseCounts(
        vocabulary, np.concatenate(words), np.concatenate(counts, dtype=np.int64)
    )


def _encode_words(text: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return 1-based word ids, with separators at phrase boundaries, and the vocabulary."""
    in_word = _IS_WORD_BYTE[text]
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    words = to_binary_array(
        text[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    segment_ids = np.searchsorted(np.flatnonzero(_IS_PHRASE_DELIMITER[text]), starts)
    positions = np.arange(len(starts)) + np.cumsum(np.diff(segment_ids, prepend=0) > 0)
    ids = np.full(positions.max(initial=0) + 2, SEPARATOR, np.int32)
    ids[positions] = words.indices.to_numpy() + 1
    return ids, words.dictionary


def _index_shards(
    batches: Iterable[pa.RecordBatch], max_words: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    for (lang, fan_out), text in _buffer_shards(batches, shard_bytes):
        yield _partition_phrases(
            _count_shard_phrases(text.lower(), max_words), (lang, fan_out, 0), seed=0
        )


def _buffer_shards(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[tuple, bytearray]]:
    """Buffer texts by language, flushing the largest buffer when the total hits ``max_bytes``."""
    buffers = defaultdict(bytearray)
    buffered_bytes = 0
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        keys = zip(batch["lang"].to_pylist(), batch["fan_out"].to_pylist())
        for key, text in zip(keys, batch["text"].cast(pa.large_binary()).to_pylist()):
            buffers[key] += text + b"\n"
            buffered_bytes += len(text) + 1
            if buffered_bytes >= max_bytes:
                largest_key = max(buffers, key=lambda k: len(buffers[k]))
                buffered_bytes -= len(buffers[largest_key])
                yield largest_key, buffers.pop(largest_key)
    yield from buffers.items()


def _partition_phrases(
    phrase_counts: _PhraseCounts, bucket: _BucketKey, seed: int
) -> pa.RecordBatch:
    """Hash-partition phrases into sub-buckets of ``bucket``, serializing one block at a time."""
    lang, fan_out, parent_id = bucket
    vocabulary = pa.concat_arrays([pa.array([b""]), phrase_counts.vocabulary])
    child_ids = (_hash_phrases(vocabulary, phrase_counts.words, seed) % fan_out).astype(
        np.min_scalar_type(fan_out)
    )
    order = np.argsort(child_ids, kind="stable")
    # Prefix each word with a space, or with a newline if it starts a phrase.
    prefixed_words = pa.concat_arrays(
        [
            pc.binary_join_element_wise(b"", vocabulary, prefix)
            for prefix in (b" ", b"\n")
        ]
    )
    blocks = []
    for child_id, (start, end) in enumerate(
        pairwise(lengths_to_offsets(np.bincount(child_ids)))
    ):
        if start < end:
            words = phrase_counts.words.take(order[start:end], axis=0)
            words[:, 0] += len(vocabulary)
            lines = flatten_bytes(prefixed_words.take(words[words > 0]))[0][1:]
            payload = lines, phrase_counts.counts[order[start:end]]
            compressed = [
                zstandard.compress(array.tobytes(), level=1) for array in payload
            ]
            blocks.append((lang, fan_out, parent_id * fan_out + child_id, *compressed))
    return pa.record_batch(list(zip(*blocks)), schema=_SHUFFLE_BLOCK_SCHEMA)


def _hash_phrases(vocabulary: pa.Array, words: np.ndarray, seed: int) -> np.ndarray:
    """Hash each phrase by its text, so the result is independent of shard-local word ids."""
    word_bytes = vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes, repeat(seed)), np.uint64
    )
    hashes = np.zeros(len(words), np.uint64)
    for column in words.T:
        hashes += word_hashes[column]
        hashes *= _HASH_MULTIPLIER
    return hashes >> 32


def _read_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[_BucketKey, Iterator[pa.Table]]]:
    """Group sorted blocks by bucket, yielding each key with its lazily deserialized blocks."""

    def deserialize(block: dict) -> pa.Table:
        lines = pa.array([zstandard.decompress(block["phrases"])])
        counts = np.frombuffer(zstandard.decompress(block["counts"]), np.int64)
        return pa.table(
            {"phrase": pc.split_pattern(lines, b"\n").flatten(), "count": counts}
        )

    sub_batches = split_batches(batches, "phrases", _BATCH_BYTES)
    blocks = (block for batch in sub_batches for block in batch.to_pylist())
    for bucket, bucket_blocks in groupby(
        blocks, itemgetter("lang", "fan_out", "bucket")
    ):
        yield bucket, map(deserialize, bucket_blocks)


def _sum_phrase_counts(tables: Iterable[pa.Table], min_count: int = 0) -> pa.Table:
    """Sum counts per phrase, slicing by phrase byte length to keep the hash table small."""
    combined = pa.concat_tables(tables)
    slice_ids = pc.bit_wise_and(
        pc.binary_length(combined["phrase"]), _SLICES_PER_BUCKET - 1
    )
    frequent = []
    for slice_id in range(_SLICES_PER_BUCKET):
        grouped = combined.filter(pc.equal(slice_ids, slice_id)).group_by(
            "phrase", use_threads=False
        )
        sums = grouped.aggregate([("count", "sum")]).rename_columns(["phrase", "count"])
        frequent.append(sums.filter(pc.greater_equal(sums["count"], min_count)))
    return pa.concat_tables(frequent)


def _repartition_buckets(
    batches: Iterable[pa.RecordBatch], seed: int, held_bytes: int
) -> Iterator[pa.RecordBatch]:
    def combine_and_partition(
        tables: list[pa.Table], bucket: _BucketKey
    ) -> pa.RecordBatch:
        sums = _sum_phrase_counts(tables)
        phrase_ids = np.arange(1, len(sums) + 1).reshape(-1, 1)
        phrase_counts = _PhraseCounts(
            sums["phrase"].combine_chunks(), phrase_ids, sums["count"].to_numpy()
        )
        return _partition_phrases(phrase_counts, bucket, seed)

    for bucket, tables in _read_buckets(batches):
        buffer, buffered_bytes = [], 0
        for table in tables:
            if buffered_bytes >= held_bytes:
                yield combine_and_partition(buffer, bucket)
                buffer, buffered_bytes = [], 0
            buffer.append(table)
            buffered_bytes += table.nbytes
        yield combine_and_partition(buffer, bucket)


def _sum_buckets(
    batches: Iterable[pa.RecordBatch], min_count: int
) -> Iterator[pa.RecordBatch]:
    for (lang, *_), tables in _read_buckets(batches):
        frequent = _sum_phrase_counts(tables, min_count)
        columns = {
            "lang": pa.repeat(lang, len(frequent)),
            "phrase": frequent["phrase"].cast(pa.string()),
            "count": frequent["count"],
        }
        yield from pa.table(columns).combine_chunks().to_batches()
