import itertools
import zlib

import numpy as np
import pytest

from opstally.llm import queries, token_files
from opstally.llm.huffman import HuffmanCode, limited_code_lengths
from opstally.llm.tokenizing import tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS_WITH_IDS,
    make_documents,
    make_edge_case_documents,
    reference_token_ids,
    load_reference_tokenizer,
)
from tests.support import read_rows, collect_records, collect_tuples


@pytest.mark.parametrize("limit", [3, 4, 5])
def test_limited_code_lengths_are_optimal(limit):
    counts = np.array([1, 40, 1, 2, 4, 9])
    feasible_lengths = [
        lengths
        for lengths in itertools.product(range(1, limit + 1), repeat=len(counts))
        if sum(2**-length for length in lengths) <= 1
    ]
    actual = limited_code_lengths(counts, limit)
    assert tuple(actual) in feasible_lengths
    assert actual @ counts == min(np.array(feasible_lengths) @ counts)


def test_rejects_too_many_symbols_for_length_limit():
    with pytest.raises(ValueError, match="cannot be coded"):
        limited_code_lengths(np.ones(9, int), 3)


def test_codes_are_canonical():
    code = HuffmanCode(np.array([9, 3, 7, 5]), np.array([3, 2, 1, 3]))
    bits, checkpoints = code.encode(np.array([7, 3, 5, 9, 7]), block_tokens=2)
    assert bits == bytes([0b0_10_110_11, 0b1_0_000000])
    assert checkpoints.tolist() == [0, 3, 9]


@pytest.mark.parametrize(("symbols", "limit"), [(1, 4), (40, 25), (40, 6), (3_000, 12)])
def test_blocks_decode_independently(symbols, limit):
    rng = np.random.default_rng(symbols)
    lengths = limited_code_lengths(2 ** (np.arange(symbols) % 40), limit)
    code = HuffmanCode(np.arange(symbols), lengths)
    ids = rng.integers(symbols, size=1_003)
    bits, checkpoints = code.encode(ids, 16)
    assert lengths.max() <= limit
    assert np.array_equal(code.decode(bits, checkpoints, 16, len(ids)), ids)
    assert np.array_equal(
        code.decode(bits, checkpoints[37:38], 16, 16), ids[37 * 16 : 38 * 16]
    )


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows_round_trip_in_order_and_by_range(spark, output):
    path = tokenizer_path(queries.WORD_TOKENIZER_FILE)
    token_files.write_token_files(
        make_edge_case_documents(spark), output, path, end_id=2, segment_tokens=100
    )
    stored_df = token_files.with_stream_start(
        token_files.read_token_files(spark, output), output
    )
    actual = sorted(collect_records(stored_df), key=lambda row: row["start"])

    tokenizer = load_reference_tokenizer(queries.WORD_TOKENIZER_FILE)
    expected = [
        reference_token_ids(tokenizer, row[1]) for row in EDGE_CASE_ROWS_WITH_IDS
    ]
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in actual] == expected
    assert [row["start"] for row in actual] == [
        0,
        *itertools.accumulate(map(len, expected)),
    ][:-1]

    stream = np.concatenate(expected).astype("<u4")
    start, stop = len(stream) - 1_500, len(stream) - 9
    chunks = sorted(
        collect_tuples(token_files.read_token_range(spark, output, start, stop))
    )
    assert chunks[0][0] == start
    assert b"".join(ids for _, ids in chunks) == stream[start:stop].tobytes()


def test_empty_corpus_round_trips(spark, output):
    path = tokenizer_path(queries.WORD_TOKENIZER_FILE)
    token_files.write_token_files(make_documents(spark, []), output, path, end_id=2)
    assert not collect_records(token_files.read_token_files(spark, output))
    assert not collect_records(token_files.read_token_range(spark, output, 0, 10))


def test_job_matches_reference_tokenizer(spark, sample_dir):
    tokenizer = load_reference_tokenizer(queries.WORD_TOKENIZER_FILE)
    expected = set()
    start = 0
    for row in sorted(
        read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array(reference_token_ids(tokenizer, row["text"]), "<u4")
        expected.add((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_tuples(queries.stored_token_ids(spark, sample_dir)) == expected


def test_rerun_overwrites_corpus_even_after_interrupted_write(spark, output):
    def write_and_read_doc_ids(rows):
        path = tokenizer_path(queries.WORD_TOKENIZER_FILE)
        token_files.write_token_files(
            make_documents(spark, rows), output, path, end_id=2
        )
        return collect_tuples(token_files.read_token_files(spark, output), "doc_id")

    # Simulate partial output from a run interrupted while moving its tables into place.
    spark.range(1).write.parquet(f"{output}/codebook")
    assert write_and_read_doc_ids([(1, "one"), (2, "two")]) == {(1,), (2,)}
    assert write_and_read_doc_ids([(3, "three")]) == {(3,)}
