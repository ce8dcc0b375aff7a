import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from opstally.llm import collocations, phrase_counts, queries
from opstally.llm.fm_index import BidirectionalIndex
from tests.llm.corpora import (
    EDGE_CASE_ROWS_WITH_IDS,
    make_documents,
    make_edge_case_documents,
    run_reference_sql,
)
from tests.support import collect_records, collect_tuples

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
RANKING_COLUMNS = (
    "lang rank phrase count first_count rest_count language_words score".split()
)


def reference_counts(rows, max_words=4):
    counts = Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            counts[lang, ()] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, words[start : start + size])
                    for start in range(len(words) - size + 1)
                )
    return +counts


def reference_ranking(rows, min_count):
    counts = reference_counts(rows)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    scored_rows = []
    for (lang, words), count in candidates.items():
        phrase = " ".join(words)
        if not any(
            other_lang == lang
            and f" {phrase} " in f" {' '.join(other_words)} "
            and 100 * other_count >= 80 * count
            for (other_lang, other_words), other_count in candidates.items()
            if len(other_words) > len(words)
        ):
            splits = [(words[:k], words[k:]) for k in range(1, len(words))]
            split_counts = [
                (counts[lang, prefix], counts[lang, suffix])
                for prefix, suffix in splits
            ]
            weakest_split = min(
                split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
            )
            scored_rows.append(
                (
                    lang,
                    phrase,
                    count,
                    *weakest_split,
                    counts[lang, ()],
                    2_000_000 * count // sum(weakest_split),
                )
            )
    ranks, result = Counter(), set()
    for lang, *rest in sorted(
        scored_rows, key=lambda row: (-row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        result.add((lang, ranks[lang], *rest))
    return result


def counts_to_rows(counts):
    return {(lang, " ".join(words), count) for (lang, words), count in counts.items()}


def generate_random_documents(n_docs):
    rng = random.Random(n_docs)
    vocabulary = [
        *"a A b c É é z \U0001f600 \uffee x\x00y".split(),
        "New York",
        "new york z",
        "a a a",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\x0b", " ", "-"]
    return [
        (
            doc_id,
            "".join(
                rng.choice(vocabulary) + rng.choice(separators)
                for _ in range(rng.randrange(60))
            ),
            rng.choice(["en", "en", "en", "", None, "und"]),
        )
        for doc_id in range(n_docs)
    ]


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.lists(st.integers(0, 3), max_size=60),
    st.lists(st.booleans(), min_size=1, max_size=6),
)
def test_left_and_right_extensions_yield_same_phrases_and_intervals(
    word_ids, directions
):
    index = BidirectionalIndex(np.array([*word_ids, 0], np.int32), len(directions))
    phrases = index.empty_phrase()
    for size, (extend_left, baseline) in enumerate(zip(directions, index.phrases()), 1):
        phrases = (
            index.left_extensions(phrases)
            if extend_left
            else index.right_extensions(phrases)
        )
        ngrams = [
            tuple(word_ids[start : start + size])
            for start in range(len(word_ids) - size + 1)
        ]
        expected = Counter(ngram for ngram in ngrams if 0 not in ngram)
        assert sorted(zip(map(tuple, phrases.words), phrases.counts)) == sorted(
            expected.items()
        )
        assert sorted(np.column_stack(phrases).tolist()) == sorted(
            np.column_stack(baseline).tolist()
        )


@pytest.mark.parametrize(
    "shard_bytes, max_fan_out", [(1 << 20, 8192), (700, 8192), (700, 3)]
)
def test_counts_are_exact_regardless_of_sharding(spark, shard_bytes, max_fan_out):
    rows = generate_random_documents(200)
    counts = phrase_counts.count_phrases(
        make_documents(spark, rows, 5), 4, 1, shard_bytes, max_fan_out
    )
    assert sorted(map(tuple, counts.collect())) == sorted(
        counts_to_rows(reference_counts(rows))
    )


def test_min_count_applies_to_total_across_shards(spark):
    rows = [(doc_id, f"w{doc_id} rare pair. " + "." * 100) for doc_id in range(30)]
    counts = phrase_counts.count_phrases(
        make_documents(spark, rows), min_count=30, shard_bytes=100
    )
    expected = {("", 90), ("rare", 30), ("pair", 30), ("rare pair", 30)}
    assert collect_tuples(counts, "phrase", "count") == expected


def test_ranking_matches_brute_force(spark, as_if_large):
    rows = generate_random_documents(150)
    ranked = collocations.mine_collocations(make_documents(spark, rows), min_count=4)
    assert collect_tuples(ranked, *RANKING_COLUMNS) == reference_ranking(rows, 4)


def test_ranking_handles_large_counts_tied_splits_and_nested_phrases(spark):
    large_count = 2**62
    counts = {
        **{"": large_count, "a": large_count, "b": large_count, "c": large_count - 1},
        **{"a b": large_count - 5, "b c": 5 * 2**59, "a b c": 2**61},
        **{"x": 10**9, "y": 10**9, "z": 10**9 + 1, "x y": 100, "y z": 100, "x y z": 79},
    }
    df = spark.createDataFrame(
        [("en", *entry) for entry in counts.items()],
        "lang string, phrase string, count long",
    )
    columns = "rank", "phrase", "cut", "score", "left_extensions", "right_extensions"
    assert collect_tuples(collocations.rank_collocations(df), *columns) == {
        (1, "a b", 1, 999_999, 0, 1),
        (2, "a b c", 2, 500_000, 0, 0),
        (3, "x y", 1, 0, 0, 1),
        (4, "y z", 1, 0, 1, 0),
        (5, "x y z", 1, 0, 0, 0),
    }


def test_edge_case_counts_match_reference(spark):
    counts = phrase_counts.count_phrases(make_edge_case_documents(spark), max_words=2)
    assert collect_tuples(counts) == counts_to_rows(
        reference_counts(EDGE_CASE_ROWS_WITH_IDS, 2)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "..."), (3, "two words")]])
def test_corpus_without_frequent_phrases_returns_no_rows(spark, rows):
    assert (
        collect_records(
            collocations.mine_collocations(make_documents(spark, rows)).select(
                RANKING_COLUMNS
            )
        )
        == []
    )


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(queries.top_collocations, sample_dir)
    assert (
        expected
        and collect_tuples(queries.top_collocations(spark, sample_dir)) == expected
    )
