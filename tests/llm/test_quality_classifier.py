import dataclasses
import zlib

import numpy as np
import pytest

from opstally.llm import quality_classifier, queries
from opstally.llm.byte_cnn import FILTER_WIDTH, ByteCNN, Chunks
from tests.llm.corpora import (
    LONG_TEXT,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import read_rows, collect_records, collect_tuples

LABELS_SCHEMA = "doc_id long, label int"


@pytest.mark.parametrize("length", [0, 5, 256, 257, 504, 505, 3_000])
def test_chunks_cover_every_sliding_window(length):
    def extract_windows(data):
        return {data[i : i + FILTER_WIDTH] for i in range(len(data) - FILTER_WIDTH + 1)}

    text = np.random.default_rng(length).bytes(length)
    chunks = Chunks.covering([b"before", text, b"after"])
    assert extract_windows(text) <= set().union(
        *[extract_windows(row.tobytes()) for row in chunks.rows[1:-1]]
    )
    assert chunks.counts.tolist() == [1, len(chunks.rows) - 2, 1]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {name: value.shape for name, value in vars(ByteCNN.untrained(rng)).items()}
    network = ByteCNN(
        **{name: rng.normal(0, 0.1, shape) for name, shape in shapes.items()}
    )
    texts = [generate_text(1, 150).encode(), b"la " * 200, b"short", b""]
    labels = np.array([1, 0, 1, 0])

    def compute_loss(name, delta):
        perturbed = dataclasses.replace(
            network, **{name: getattr(network, name) + delta}
        )
        return -np.log(np.abs(1 - labels - perturbed.probabilities(texts))).mean()

    for name, gradient in network.gradients(texts, labels).items():
        step = 1e-8 * rng.normal(size=gradient.shape)
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert (gradient * step).sum() == pytest.approx(
            central_difference, rel=1e-3, abs=0
        ), name


def test_forward_pass_matches_reference():
    rng = np.random.default_rng(1)
    shapes = {name: value.shape for name, value in vars(ByteCNN.untrained(rng)).items()}
    network = ByteCNN(
        **{name: rng.normal(0, 0.2, shape) for name, shape in shapes.items()}
    )

    def encode_chunk(chunk):
        responses = [
            sum(network.filters[k, chunk[i + k]] for k in range(FILTER_WIDTH))
            for i in range(252)
        ]
        left_max = np.max(responses[:126], axis=0)
        right_max = np.max(responses[126:], axis=0)
        features = np.concatenate(
            [np.maximum(left_max, right_max), np.abs(left_max - right_max)]
        )
        return np.tanh(features @ network.hidden + network.hidden_bias)

    def predict_probability(text):
        text = text.ljust(256, b"\xff")
        starts = [*range(0, len(text) - 256, 248), len(text) - 256]
        activations = [encode_chunk(text[start : start + 256]) for start in starts]
        pooled = np.concatenate(
            [np.mean(activations, axis=0), np.max(activations, axis=0)]
        )
        return 1 / (1 + np.exp(-(pooled @ network.output + network.output_bias[0])))

    texts = [b"", b"short", *[generate_text(n, n).encode() for n in (45, 90, 700)]]
    assert network.probabilities(texts) == pytest.approx(
        list(map(predict_probability, texts))
    )


def test_trailing_spam_lowers_score_of_long_text(spark):
    spam = " buy$$$ now###" * 40
    rows = [(n, generate_text(n, 200) + spam * (n % 2)) for n in range(60)]
    labels = spark.createDataFrame([(n, 1 - n % 2) for n in range(60)], LABELS_SCHEMA)
    network = quality_classifier.fit_classifier(
        make_documents(spark, rows), labels, steps=100
    )
    held_out_docs = make_documents(spark, [(1, LONG_TEXT), (2, LONG_TEXT + spam)])
    scores = dict(
        collect_tuples(quality_classifier.score_documents(held_out_docs, network))
    )
    assert scores[2] < scores[1] / 2


def test_training_respects_example_and_byte_limits(spark, monkeypatch):
    training_texts = []
    monkeypatch.setattr(
        quality_classifier,
        "train_network",
        lambda texts, *_: training_texts.extend(texts),
    )
    docs = make_documents(
        spark, [(n, "x" * (100 if n % 2 else 5_000)) for n in range(100)]
    )
    labels = spark.createDataFrame([(n, 1) for n in range(500)], LABELS_SCHEMA)
    quality_classifier.fit_classifier(docs, labels, max_examples=40, max_bytes=1_000)
    assert training_texts == [b"x" * 100] * 10


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    labels = spark.createDataFrame(
        [(-5, 0), (4, 1), (4, 1), (6, None), (None, 1), (99, 7)], LABELS_SCHEMA
    )
    network = quality_classifier.fit_classifier(docs, labels, steps=30)
    actual = collect_records(
        quality_classifier.score_documents(docs, network).orderBy("doc_id")
    )
    scores = [row["score"] for row in actual]
    assert len(scores) == 8 and scores[0] == scores[1] < 0.3 < scores[4] == scores[5]
    assert scores[6] == scores[7]

    empty_df = make_documents(spark, [])
    untrained = quality_classifier.fit_classifier(empty_df, labels)
    assert collect_tuples(
        quality_classifier.score_documents(docs, untrained), "score"
    ) == {(0.5,)}
    assert not collect_records(quality_classifier.score_documents(empty_df, untrained))


def test_job_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample_dir, tmp_path
):
    predictions = {
        row["doc_id"]: row
        for row in collect_records(queries.quality_scores(spark, sample_dir))
    }
    for doc_id, row in predictions.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
    labels = [
        row
        for row in read_rows(sample_dir, "labels")
        if predictions[row["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [
                predictions[row["doc_id"]]["predicted"] == row["quality"]
                for row in labels
            ]
        )
        > 0.96
    )

    held_out_ids = ", ".join(str(row["doc_id"]) for row in labels)
    flip_expr = f"if(doc_id IN ({held_out_ids}), 1 - quality, quality) AS quality"
    flipped_labels = spark.read.parquet(f"{sample_dir}/labels.parquet").selectExpr(
        "doc_id", flip_expr
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    rerun_rows = collect_records(queries.quality_scores(spark, str(tmp_path)))
    assert {row["doc_id"]: row for row in rerun_rows} == predictions
