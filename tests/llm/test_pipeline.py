import re
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from opstally.llm.corpus import DOCUMENT_COLUMNS
from tests.llm.corpora import make_documents, make_edge_case_documents, generate_text
from tests.support import capture_executed_plans, collect_records

STAGES = dict(corpus_pipeline.STAGES)
JVM_ONLY_STAGES = ["quality_rules", "line_dedup", "source_mixing"]


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    footer = "\nall rights reserved by nobody"
    rows = [(n, generate_text(n, 100) + footer, "en", "a") for n in range(10, 19)]
    rows += [
        (1, "too short" + footer, "en", "a"),
        (2, generate_text(2, 100).replace(" ", "### "), "en", "a"),
        (20, generate_text(20, 100), "en", "b"),
        (21, generate_text(20, 100, line_words=7), "en", "b"),
    ]
    docs = make_documents(spark, rows)
    stage_outputs = {}
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        stage_outputs[name] = collect_records(docs)

    def count_by_doc_id(stage_name):
        return Counter(row["doc_id"] for row in stage_outputs[stage_name])

    assert set(count_by_doc_id("quality_rules")) == {*range(10, 19), 20, 21}
    assert [
        row["doc_id"] for row in stage_outputs["line_dedup"] if footer in row["text"]
    ] == [10]
    assert all(
        row["n_chars"] == len(row["text"]) for row in stage_outputs["line_dedup"]
    )
    assert count_by_doc_id("line_dedup") - count_by_doc_id("simhash_near_dedup") == {
        21: 1
    }
    assert (
        count_by_doc_id("source_mixing")[20] == 3
        and count_by_doc_id("source_mixing").total() == 10
    )
    assert count_by_doc_id("best_fit_packing") == count_by_doc_id("source_mixing")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/*"))
    pipeline_output = collect_records(corpus_pipeline.run(spark, str(tmp_path)))
    assert len(set(checkpoint_dir.glob("*/*")) - existing_checkpoints) == 1
    assert sorted(map(str, pipeline_output)) == sorted(
        map(str, stage_outputs["best_fit_packing"])
    )


@pytest.mark.parametrize(
    ("name", "survivors"),
    [
        ("quality_rules", {3, 4, 6, 2**62}),
        ("line_dedup", {-5, 1, 2, 3, 4, 6, 2**62}),
        ("simhash_near_dedup", {-5, 3, 4, 6}),
        # The mixture covers only the first quarter of document 4.
        ("source_mixing", {3, 6, 2**62}),
        ("best_fit_packing", {-5, 1, 2, 3, 4, 6, 2**62}),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, name, survivors):
    actual = []
    plans = capture_executed_plans(
        spark,
        lambda: actual.extend(
            collect_records(STAGES[name](spark, make_edge_case_documents(spark), ""))
        ),
    )
    assert {row["doc_id"] for row in actual} == survivors
    uses_python = any(re.search("InArrow|Python|Pandas", plan) for plan in plans)
    assert uses_python == (name not in JVM_ONLY_STAGES)
    assert not any(re.search("Cartesian|NestedLoop", plan) for plan in plans)

    empty_df = STAGES[name](spark, make_documents(spark, []), "")
    assert not collect_records(empty_df)
    assert (
        name == "best_fit_packing"
        or tuple(empty_df.columns) == tuple(actual[0]) == DOCUMENT_COLUMNS
    )
