"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the
last return ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``. Every stage drops extra
columns and rows with a null id, treats null text as empty, and treats a null language or source as
a regular value. Text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from opstally.llm import line_dedup, mixing, packing, quality_rules, queries, simhash
from opstally.llm.corpus import DOCUMENT_COLUMNS, read_corpus
from opstally.runtime import materialize_result, release_materialized


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, empty and repetitive documents, and outliers within each language and source.

    Duplicate rows, and identical texts with the same language and source, are kept or dropped
    together. A document exactly at the threshold is kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return quality_rules.drop_rejected(docs, quality_rules.evaluate_quality(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicated line only in its first document. Rows left empty are retained."""
    deduped_df = line_dedup.remove_repeated_lines(docs.select(*DOCUMENT_COLUMNS))
    return deduped_df.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, choosing the smallest id. Empty texts form one group."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    groups = simhash.find_near_duplicate_groups(docs, shingle_words=3, radius=3)
    return simhash.deduplicate_by_group(docs, groups)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times, preserving its id, to match the source weights.

    Output is ordered by slot. Texts with no words are never sampled, duplicate rows are sampled
    equally often, and ties in the shuffled order are broken by document id.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    *_, mixture = queries.build_cyclic_mixture(docs)
    return mixing.order_by_mixture(docs, mixture)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign the token ids of every row, including duplicates, to 1024-token sequences.

    An empty text yields only its end token, and equal-length pieces are placed deterministically.
    Use ``packing.assemble_sequences`` to build the sequences from the result.
    """
    packed = packing.pack_pieces(
        queries.build_checksummed_pieces(docs), queries.SEQUENCE_TOKENS
    )
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for stage_index, (name, stage) in enumerate(STAGES):
        input_df = docs
        docs = materialize_result(
            functools.partial(stage, spark, input_df, sf_dir), name
        )
        if stage_index:
            release_materialized(input_df)
    return docs
