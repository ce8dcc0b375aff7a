import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from opstally.llm import queries
from opstally.llm.token_attribution import (
    ATTRIBUTION_RULES,
    attribute_tokens,
    build_field_sections,
    split_prose_sections,
)
from opstally.llm.tokenizing import tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS_WITH_IDS,
    make_documents,
    make_edge_case_documents,
    reference_token_ids,
    load_reference_tokenizer,
)
from tests.support import read_rows, collect_records


def run_attribution(docs, sections, rule="largest_overlap"):
    result_df = attribute_tokens(
        docs, sections, tokenizer_path(queries.BYTE_TOKENIZER_FILE), rule
    )
    return sorted(
        collect_records(result_df), key=lambda row: (row["doc_id"], row["section"])
    )


def assert_totals(section_rows, doc_rows):
    tokenizer = load_reference_tokenizer(queries.BYTE_TOKENIZER_FILE)
    totals = Counter()
    expected = Counter()
    for section in section_rows:
        totals[section["doc_id"]] += section["tokens"]
    for doc_id, text, *_ in doc_rows:
        expected[doc_id] += len(reference_token_ids(tokenizer, text)) - 1
    assert dict(totals) == dict(expected)


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        ("largest_overlap", [1, 0, 1, 1, 0]),
        ("first_character", [2, 0, 0, 1, 0]),
        ("last_character", [1, 0, 0, 1, 1]),
        ("proportional", [1 + 2 / 12, 0, 7 / 12, 3 / 12 + 1 / 2, 1 / 2]),
    ],
)
def test_tokens_crossing_section_boundaries_follow_attribution_rule(
    spark, rule, expected
):
    # The tokens are "the", " information" and " age".
    sections = [
        ("a", "the i"),
        ("b", None),
        ("c", "nformat"),
        ("d", "ion a"),
        ("e", "ge"),
    ]
    schema = "doc_id long, given array<struct<name string, text string>>"
    docs = spark.createDataFrame([(1, sections), (2, None)], schema)
    *actual, null_row = run_attribution(docs, col("given"), rule)
    assert [row["tokens"] for row in actual] == pytest.approx(expected)
    assert [row["n_crossing"] for row in actual] == [1, 0, 1, 2, 1]
    assert [row["end"] for row in actual] == [5, 5, 12, 17, 19]
    assert (null_row["name"], null_row["tokens"], null_row["doc_tokens"]) == (
        None,
        0,
        0,
    )


def test_field_offsets_are_in_characters_not_bytes(spark):
    docs = spark.createDataFrame(
        [(1, "😀é", "hello")], "doc_id long, title string, body string"
    )
    actual = run_attribution(docs, build_field_sections(["title", "body"], " "))
    assert [
        (row["name"], row["start"], row["end"], row["tokens"]) for row in actual
    ] == [
        ("title", 0, 2, 3),
        ("separator", 2, 3, 0),
        ("body", 3, 8, 1),
    ]


def test_token_with_leading_space_is_attributed_to_its_words_section(spark):
    docs = make_documents(spark, [(1, "Version 1.5 is out. It works\n\nGet it")])
    actual = run_attribution(docs, split_prose_sections("text"))
    assert [
        (row["name"], row["end"], row["tokens"], row["n_crossing"]) for row in actual
    ] == [
        ("lead", 20, 7, 1),
        ("paragraph", 30, 4, 1),
        ("paragraph", 36, 2, 0),
    ]


def test_handles_edge_case_rows(spark):
    assert_totals(
        run_attribution(make_edge_case_documents(spark), split_prose_sections("text")),
        EDGE_CASE_ROWS_WITH_IDS,
    )
    assert not run_attribution(make_documents(spark, []), split_prose_sections("text"))


def test_job_section_counts_sum_to_document_totals(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    assert_totals(
        collect_records(queries.section_token_counts(spark, sample_dir)), rows
    )


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_section_counts_match_character_level_reference(spark, rule):
    rng, rows, expected = random.Random(2), [], []
    tokenizer = load_reference_tokenizer(queries.BYTE_TOKENIZER_FILE)
    for doc_id in range(40):
        text = "".join(
            rng.choices([" international", " the", "é", "😀", "\n\n", "ing"], k=30)
        )
        boundaries = [0, *sorted(rng.choices(range(len(text) + 1), k=25)), len(text)]
        rows.append(
            (doc_id, [("part", text[start:end]) for start, end in pairwise(boundaries)])
        )
        section_by_offset = [
            i
            for i, (start, end) in enumerate(pairwise(boundaries))
            for _ in range(start, end)
        ]
        token_counts = [0.0] * (len(boundaries) - 1)
        for start, end in tokenizer.encode(text, add_special_tokens=False).offsets:
            char_sections = section_by_offset[start:end]
            assigned_sections = {
                "largest_overlap": [max(char_sections, key=char_sections.count)],
                "first_character": char_sections[:1],
                "last_character": char_sections[-1:],
                "proportional": char_sections,
            }[rule]
            for section in assigned_sections:
                token_counts[section] += 1 / len(assigned_sections)
        expected += token_counts
    docs = spark.createDataFrame(
        rows, "doc_id long, cut array<struct<name string, text string>>"
    )
    actual = run_attribution(docs, col("cut"), rule)
    assert [row["tokens"] for row in actual] == pytest.approx(expected)
