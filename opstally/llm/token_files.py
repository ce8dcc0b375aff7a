"""A compact file format for a tokenized corpus.

The token ids of all documents form one stream in ascending ``doc_id`` order, compressed with a
single canonical Huffman code. The bytes are stored through Spark's Parquet writer, so any file
system and committer works. A corpus directory contains three tables:

- ``codebook``: ``token_id``, ``count`` and ``code_length``, which fully define the code.
- ``segments``: runs of whole documents. ``bits`` holds the compressed ids, and ``checkpoints`` the
  bit offset of each independently decodable block of ``block_tokens`` ids. ``doc_ids`` and
  ``doc_lengths`` map the ids back to their documents.
- ``index``: the ``segment_start`` of each segment in the stream. It is written last, so a
  directory without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from opstally.llm.batches import (
    to_binary_array,
    flatten_bytes,
    split_batches,
    lengths_to_offsets,
)
from opstally.llm.corpus import select_texts
from opstally.llm.huffman import HuffmanCode, limited_code_lengths
from opstally.llm.tokenizing import CHUNK_BYTES, BroadcastEncoder
from opstally.operators.ordering import with_running_totals
from opstally.runtime import (
    materialize,
    release_materialized,
    register_pickle_by_value,
    write_parquet,
)
from opstally.sinks.tables import replacing

register_pickle_by_value(__name__)

_SCHEMAS = {
    "codebook": "token_id long, count long, code_length long",
    "segments": """
        n_tokens long, block_tokens long, doc_ids array<long>, doc_lengths array<long>,
        checkpoints array<long>, bits binary""",
    "index": "segment long, segment_start long, n_tokens long",
}


def write_token_files(
    docs: DataFrame,
    corpus_dir: str,
    tokenizer_file: str,
    *,
    end_id: int,
    max_code_bits: int = 18,
    block_tokens: int = 256,
    segment_tokens: int = 1 << 18,
) -> None:
    """Tokenize each text, append ``end_id``, and write the compressed stream to ``corpus_dir``.

    A null or empty text produces only ``end_id``. Duplicate rows are kept, and rows that share a
    ``doc_id`` are ordered by their token ids. Empty input produces a valid, empty corpus. An
    existing corpus is replaced only after the new one is fully written.
    """
    spark = docs.sparkSession
    encoder = BroadcastEncoder(spark, tokenizer_file)
    vocab_size = max(encoder.largest_id, end_id) + 1
    id_dtype = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")
    encoded = materialize(
        _encode(docs, encoder, end_id, id_dtype), "token-ids", compression="zstd"
    )

    counts = (
        _count_token_ids(encoded, id_dtype, vocab_size).toArrow().sort_by("token_id")
    )
    token_ids = counts["token_id"].to_numpy()
    code_lengths = limited_code_lengths(counts["count"].to_numpy(), max_code_bits)
    codebook = spark.createDataFrame(
        counts.append_column("code_length", [code_lengths])
    )

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(token_ids, code_lengths)
        for chunk in split_batches(batches, "ids", segment_tokens * id_dtype.itemsize):
            data, offsets = flatten_bytes(chunk["ids"])
            bits, checkpoints = code.encode(data.view(id_dtype), block_tokens)
            segment = {
                "n_tokens": len(data) // id_dtype.itemsize,
                "block_tokens": block_tokens,
                "doc_ids": chunk["doc_id"].to_numpy(),
                "doc_lengths": np.diff(offsets) // id_dtype.itemsize,
                "checkpoints": checkpoints,
                "bits": bits,
            }
            yield pa.RecordBatch.from_pylist([segment])

    segments = (
        encoded.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "ids")
        .mapInArrow(compress, _SCHEMAS["segments"])
        .withColumn("segment", monotonically_increasing_id())
    )
    with replacing(spark, corpus_dir, ["index", "segments", "codebook"]) as staging_dir:
        write_parquet(codebook.coalesce(1), f"{staging_dir}/codebook")
        write_parquet(segments, f"{staging_dir}/segments")
        release_materialized(encoded)
        segment_sizes = _read_segments(spark, staging_dir).select("segment", "n_tokens")
        segment_ends = with_running_totals(
            segment_sizes, [], ["segment"], {"end": col("n_tokens")}
        )
        index = segment_ends.selectExpr(
            "segment", "end - n_tokens AS segment_start", "n_tokens"
        )
        write_parquet(index, f"{staging_dir}/index")


def read_token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``segment``, ``offset``, ``n_tokens`` and ``ids``.

    ``offset`` is relative to the segment. ``ids`` holds little-endian unsigned 32-bit integers.
    """
    token_ids, code_lengths = _read_codebook(spark, corpus_dir)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(token_ids, code_lengths)
        for row in _iter_rows(batches):
            ids = code.decode(
                row["bits"], row["checkpoints"], row["block_tokens"], row["n_tokens"]
            )
            offsets = lengths_to_offsets(np.array(row["doc_lengths"]))
            yield pa.record_batch(
                {
                    "doc_id": row["doc_ids"],
                    "segment": np.full(len(row["doc_ids"]), row["segment"]),
                    "offset": offsets[:-1],
                    "n_tokens": row["doc_lengths"],
                    "ids": to_binary_array(ids.astype("<u4", copy=False), offsets),
                }
            )

    schema = "doc_id long, segment long, offset long, n_tokens long, ids binary"
    return _read_segments(spark, corpus_dir).mapInArrow(decode, schema)


def with_stream_start(docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Replace ``segment`` and ``offset`` with ``start``, the document's token offset in the stream.

    This requires a join, so drop or hash ``ids`` first if the full values are not needed.
    """
    index = _read_table(docs.sparkSession, corpus_dir, "index").drop("n_tokens")
    return (
        docs.join(index, "segment")
        .withColumn("start", col("segment_start") + col("offset"))
        .drop("segment", "segment_start", "offset")
    )


def read_token_range(
    spark: SparkSession, corpus_dir: str, start: int, stop: int
) -> DataFrame:
    """Read the token range ``[start, stop)`` as rows of ``start`` and ``ids``.

    Only segments that overlap the range are read, and only overlapping blocks are decoded.
    """
    token_ids, code_lengths = _read_codebook(spark, corpus_dir)
    overlapping = _read_table(spark, corpus_dir, "index").filter(
        f"greatest(segment_start, {start}) < least(segment_start + n_tokens, {stop})"
    )
    min_segment, max_segment = overlapping.agg(
        F.min("segment"), F.max("segment")
    ).first()

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(token_ids, code_lengths)
        for row in _iter_rows(batches):
            segment_start = row["segment_start"]
            block_size = row["block_tokens"]
            lo = max(start - segment_start, 0)
            hi = min(stop - segment_start, row["n_tokens"])
            checkpoints = row["checkpoints"][
                lo // block_size : (hi - 1) // block_size + 1
            ]
            ids = code.decode(
                row["bits"], checkpoints, block_size, lo % block_size + hi - lo
            )
            range_bytes = ids[lo % block_size :].astype("<u4").tobytes()
            yield pa.record_batch({"start": [segment_start + lo], "ids": [range_bytes]})

    return (
        _read_segments(spark, corpus_dir)
        .filter(col("segment").between(min_segment, max_segment))
        .join(overlapping.drop("n_tokens"), "segment")
        .mapInArrow(decode, "start long, ids binary")
    )


def _encode(
    docs: DataFrame, encoder: BroadcastEncoder, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text", CHUNK_BYTES):
            ids, offsets = encoder.get().ids(chunk["text"], end_id)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "ids": to_binary_array(ids.astype(id_dtype), offsets),
                }
            )

    return select_texts(docs).mapInArrow(encode, "doc_id long, ids binary")


def _count_token_ids(
    encoded: DataFrame, id_dtype: np.dtype, vocab_size: int
) -> DataFrame:
    """Count occurrences of each token id in the corpus, returning at most ``vocab_size`` rows."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for chunk in split_batches(batches, "ids", CHUNK_BYTES):
            counts += np.bincount(
                flatten_bytes(chunk["ids"])[0].view(id_dtype), minlength=vocab_size
            )
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"token_id": seen_ids, "count": counts[seen_ids]})

    partial_counts = encoded.select("ids").mapInArrow(
        count_partition, "token_id long, count long"
    )
    return partial_counts.groupBy("token_id").agg(F.sum("count").alias("count"))


def _read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.schema(_SCHEMAS[name]).parquet(f"{corpus_dir}/{name}")


def _read_segments(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return spark.read.schema(f"{_SCHEMAS['segments']}, segment long").parquet(
        f"{corpus_dir}/segments"
    )


def _read_codebook(
    spark: SparkSession, corpus_dir: str
) -> tuple[np.ndarray, np.ndarray]:
    codebook = _read_table(spark, corpus_dir, "codebook").toArrow()
    return codebook["token_id"].to_numpy(), codebook["code_length"].to_numpy()


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield from batch.slice(i, 1).to_pylist()
