import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import col, length

from opstally.llm import filter_audit, queries
from tests.llm.corpora import (
    make_documents,
    make_edge_case_documents,
    run_reference_sql,
)
from tests.support import collect_records, collect_tuples

FILTERS = ["short", "spam", "copy", "lang"]


def apply_filter_permutations(rows):
    """Compute the expected audit rows by applying the filters sequentially in every order."""
    expected = set()
    for part in {row["part"] for row in rows}:
        part_rows = [row for row in rows if row["part"] == part]
        steps, shapley = [], Counter()
        for order in permutations(FILTERS):
            remaining = part_rows
            for step, name in enumerate(order, 1):
                removed = [row for row in remaining if row[name]]
                remaining = [row for row in remaining if not row[name]]
                failures = [row for row in part_rows if row[name]]
                exclusive_failures = [
                    row
                    for row in failures
                    if sum(bool(row[column]) for column in FILTERS) == 1
                ]
                good_lost = sum(bool(row["good"]) for row in removed)
                metrics = (
                    len(remaining),
                    len(removed),
                    len(failures) - len(removed),
                    len(exclusive_failures),
                    good_lost,
                )
                steps.append((name, (part, ">".join(order), step, *metrics)))
                shapley[name] += len(removed)
        expected |= {(*row, shapley[name], name) for name, row in steps}
    return expected


def test_packed_sums_match_brute_force_permutations(spark):
    rng = random.Random(3)
    rows = [
        {"part": rng.choice(["hot"] * 5 + ["a", "", None])}
        | {name: rng.choice([True, False, False, None]) for name in [*FILTERS, "good"]}
        for _ in range(600)
    ]
    schema = ", ".join(
        ["part string", *[f"{name} boolean" for name in [*FILTERS, "good"]]]
    )
    audit = filter_audit.audit_filter_orders(
        spark.createDataFrame(rows, schema), FILTERS, ["good"]
    )
    assert collect_tuples(audit) == apply_filter_permutations(rows)


def test_packed_fields_do_not_overflow_up_to_max_count():
    counters = filter_audit.PackedCounters("ABCDE", ["good"])
    max_count = (2**63 - 1) // 120
    total = (max_count - 7) * counters.pack(0b100001) + 7 * counters.pack(0)
    metrics = counters.unpack(total, max_count)
    assert {len(fields) for fields in metrics.values()} == {600}
    assert set(metrics["shapley"]) == {0, 120 * (max_count - 7)}
    assert set(metrics["kept"]) == {7, max_count}
    assert set(metrics["good_lost"]) == {0, max_count - 7}
    assert set(metrics["redundant"]) == {0}
    with pytest.raises(OverflowError):
        counters.unpack(total, max_count + 1)


@pytest.mark.parametrize("filters", ["", "ABCDEFGH"])
def test_rejects_zero_or_too_many_filters(filters):
    with pytest.raises(ValueError):
        filter_audit.PackedCounters(filters)


def test_detects_duplicates_across_sources_with_skewed_key(spark, as_if_large):
    rows = [(doc_id, "same", "en", "ab"[doc_id % 2]) for doc_id in range(5, 205)]
    rows += [rows[0], (1, "Same", "en", "a"), (2, None, "en", "a"), (3, "", "en", "b")]
    filter_results = filter_audit.evaluate_filters(
        make_documents(spark, rows), {}, col("source"), "copy"
    )
    assert sorted(
        row["doc_id"] for row in collect_records(filter_results.filter("NOT copy"))
    ) == [1, 2, 5, 5]
    assert filter_results.count() == len(rows)


def test_audit_handles_edge_case_documents_and_labels(spark):
    failure_conditions = {"A": length("text") == 0}
    filter_results = filter_audit.evaluate_filters(
        make_edge_case_documents(spark), failure_conditions, col("source"), "E"
    )
    labels = spark.createDataFrame(
        [(1, 0), (1, 1), (1, 1), (-5, None), (None, 1), (77, 1)],
        "doc_id long, quality int",
    )
    labelled = filter_audit.with_labels(
        filter_results, labels, {"good": col("quality") == 1}
    )
    audit = filter_audit.audit_filter_orders(labelled, "AE", ["good"]).filter(
        "filter_order = 'EA'"
    )
    assert collect_tuples(
        audit, "part", "filter", "kept", "removed", "redundant", "good_lost"
    ) == {
        (None, "E", 2, 0, 0, 0),
        (None, "A", 1, 1, 0, 0),
        ("web", "E", 3, 1, 0, 1),
        ("web", "A", 3, 0, 1, 0),
        ("books", "E", 1, 1, 0, 0),
        ("books", "A", 1, 0, 0, 0),
    }


def test_empty_input_returns_no_rows(spark):
    filter_results = filter_audit.evaluate_filters(
        make_documents(spark, []), {}, col("source"), "E"
    )
    assert collect_records(filter_audit.audit_filter_orders(filter_results, "E")) == []


def test_job_matches_reference_sql(spark, sample_dir):
    job = queries.filter_interactions
    assert collect_tuples(job(spark, sample_dir)) == run_reference_sql(job, sample_dir)
