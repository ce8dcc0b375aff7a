import random
import string

import duckdb
import pytest

from opstally.jobs import get_equivalent_sql
from opstally.llm import line_dedup, queries
from opstally.llm.corpus import WHITESPACE
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS_WITH_IDS,
    make_documents,
    make_edge_case_documents,
)
from tests.support import collect_records, collect_tuples

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_line_dedup(rows):
    first_doc_ids, result = {}, set()
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        keys = [line.strip(WHITESPACE).translate(LOWER) for line in lines]
        kept_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
        result.add(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return result


def run_line_dedup(spark, rows):
    deduplicated_df = line_dedup.remove_repeated_lines(make_documents(spark, rows))
    return collect_tuples(deduplicated_df, "doc_id", "text", "n_lines", "n_dropped")


def test_dedup_keys_ignore_only_ascii_case_and_ascii_whitespace(spark):
    first = "ten letter\nnine char\nÉcole de nuit\nten letter"
    second = (
        " \tTEN Letter\r\nnine char\nécole de nuit\nÉCOLE DE NUIT\n\u00a0ten letter\n"
    )
    assert run_line_dedup(spark, [(9, second), (7, first)]) == {
        (7, first, 4, 0),
        (9, "nine char\nécole de nuit\n\u00a0ten letter\n", 6, 2),
    }


def test_bitmaps_are_run_length_encoded_and_exclude_text(spark):
    shared_lines = [
        "a shared first line",
        "a shared second line",
        "a shared third line",
    ]
    rows = [
        (1, "\n".join(shared_lines)),
        (2, "\n".join([*shared_lines[:2], "own", "own", shared_lines[2], "own"])),
    ]
    bitmaps = line_dedup.compute_keep_bitmaps(make_documents(spark, rows))
    assert collect_records(bitmaps) == [{"doc_id": 2, "keep_runs": [0, 2, 2, 1]}]
    plan = bitmaps._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning(hash_high" in plan


@pytest.mark.usefixtures("as_if_large")
def test_splitting_a_skewed_key_does_not_change_the_result(spark):
    rng = random.Random(1)
    line_pool = [f"line number {number}" for number in range(900)] + [
        "subscribe to our letter"
    ] * 900
    rows = [
        (7 * n % 601, "\n".join(rng.choices(line_pool, k=5))) for n in range(1, 600)
    ]
    assert run_line_dedup(spark, rows) == reference_line_dedup(rows)


def test_removes_alternating_duplicate_lines_from_long_text(spark):
    rows = [(1, "\n".join(LONG_TEXT.split("\n")[::2])), (2, LONG_TEXT)]
    assert run_line_dedup(spark, rows) == reference_line_dedup(rows)


def test_handles_edge_case_rows(spark):
    actual = collect_records(
        line_dedup.remove_repeated_lines(make_edge_case_documents(spark)).orderBy(
            "doc_id"
        )
    )
    assert [row["text"] for row in actual] == [
        row[1] for row in EDGE_CASE_ROWS_WITH_IDS[:-1]
    ] + [""]
    assert [row["n_lines"] for row in actual] == [1, 1, 3, 10_000, 7, 7, 6, 6]
    assert {row["position"] for row in actual} == {"extra"}
    assert run_line_dedup(spark, []) == set()


def test_job_matches_equivalent_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    expected = connection.sql(get_equivalent_sql(queries.deduplicated_lines)).fetchall()
    assert collect_tuples(queries.deduplicated_lines(spark, sample_dir)) == set(
        expected
    )
