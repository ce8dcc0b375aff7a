"""Document quality scoring with a byte-level convolutional network."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length

from opstally.llm.batches import split_batches
from opstally.llm.byte_cnn import ByteCNN, train_network
from opstally.llm.corpus import hash_sample, select_texts
from opstally.runtime import materialize, release_materialized

_BATCH_BYTES = 2 << 20
# Much coarser than the floating-point noise between batches, so identical texts get equal scores.
_SCORE_DIGITS = 10


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    max_bytes: int = 32 << 20,
    steps: int = 400,
    scrambled_fraction: float = 0.5,
    seed: int = 0,
) -> ByteCNN:
    """Train a classifier on the documents whose ``doc_id`` has a 0 or 1 ``label`` in ``labels``.

    The training set is sampled by a hash of the id: at most ``max_examples`` untruncated texts,
    totalling at most ``max_bytes``. Null and other labels are ignored, rows are deduplicated, and
    conflicting labels resolve to 0. With no examples, the model scores every text 0.5.
    Set ``scrambled_fraction`` to 0 if the labels depend on vocabulary rather than text structure.
    """
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = hash_sample(valid_labels, "doc_id", max_examples, seed)
    examples = materialize(
        _select_binary_texts(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("lot", "label")
        .agg(F.min("text").alias("text")),
        "examples",
    )
    remaining_bytes, excluded_keys = max_bytes, []
    for sample_key, size in sorted(examples.select("lot", length("text")).collect()):
        if size <= remaining_bytes:
            remaining_bytes -= size
        else:
            excluded_keys.append(sample_key)
    excluded = docs.sparkSession.createDataFrame(
        pa.table({"lot": pa.array(excluded_keys, pa.int64())})
    )
    sample = (
        examples.join(broadcast(excluded), "lot", "left_anti").toArrow().sort_by("lot")
    )
    release_materialized(examples)
    return train_network(
        sample["text"].to_pylist(),
        sample["label"].to_numpy(),
        steps,
        scrambled_fraction,
        seed,
    )


def score_documents(docs: DataFrame, model: ByteCNN) -> DataFrame:
    """Return ``doc_id`` and ``score`` (probability of label 1) for every row, including duplicates.

    The score depends only on the full text. A null text is scored as an empty string.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            scores = model.probabilities(batch["text"].to_pylist()).round(_SCORE_DIGITS)
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return _select_binary_texts(docs).mapInArrow(
        score_batches, "doc_id long, score double"
    )


def _select_binary_texts(docs: DataFrame) -> DataFrame:
    return select_texts(docs).withColumn("text", col("text").cast("binary"))
