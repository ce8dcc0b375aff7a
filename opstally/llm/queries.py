"""Queries that run each corpus operator on a full table with production settings."""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_count,
    sha2,
    size,
)

from opstally.llm import (
    collocations,
    filter_audit,
    license_scan,
    line_dedup,
    mixing,
    neighbours,
    packing,
    quality_classifier,
    quality_rules,
    simhash,
    surrogates,
    token_attribution,
    token_files,
)
from opstally.llm.corpus import null_safe_key, read_corpus, select_texts, words
from opstally.llm.tokenizing import tokenizer_path
from opstally.operators.joins import skew_join
from opstally.runtime import new_scratch_path

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SEQUENCE_TOKENS = 1024
QUALITY_THRESHOLD = 0.3
MAX_COLLOCATIONS = 2000
SURROGATE_SECRET_CONF_KEY = "spark.opstally.llm.surrogateSecret"


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and its deduplicated text's SHA-256."""
    deduplicated = line_dedup.remove_repeated_lines(
        select_texts(read_corpus(spark, data_dir))
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII replaced by surrogates, and the spans of the replacements.

    The secret key is read from the session config ``spark.opstally.llm.surrogateSecret``.
    """
    secret = spark.conf.get(SURROGATE_SECRET_CONF_KEY, None)
    if not secret:
        warnings.warn(
            f"Set {SURROGATE_SECRET_CONF_KEY}; with the public key, guesses can be confirmed"
        )
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    pseudonymized = surrogates.replace_personal_data(
        docs, (secret or "public").encode()
    )
    return pseudonymized.select(
        "doc_id", "text", size("spans").alias("n_replaced"), "spans"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes for its language and source."""
    return quality_rules.evaluate_quality(read_corpus(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1024-token sequences and return each piece's position."""
    pieces = build_checksummed_pieces(read_corpus(spark, data_dir))
    return packing.pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def build_checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Split ``docs`` into pieces of at most 1024 tokens and add the CRC-32 of their token ids."""
    pieces = packing.tokenize_and_split(
        docs,
        tokenizer_path(BYTE_TOKENIZER_FILE),
        end_id=EOS_TOKEN_ID,
        capacity=SEQUENCE_TOKENS,
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for every twentieth embedding."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    )


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each lead and paragraph, tokenizing each document once as a whole."""
    return token_attribution.attribute_tokens(
        read_corpus(spark, data_dir),
        token_attribution.split_prose_sections("text"),
        tokenizer_path(BYTE_TOKENIZER_FILE),
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write Huffman-coded token ids, then read back each document's offset and CRC-32."""
    output_dir = output or new_scratch_path(spark, "token-files")
    docs = read_corpus(spark, data_dir)
    token_files.write_token_files(
        docs, output_dir, tokenizer_path(WORD_TOKENIZER_FILE), end_id=EOS_TOKEN_ID
    )
    stored = token_files.read_token_files(spark, output_dir)
    checksummed = stored.withColumn("ids_crc32", crc32("ids")).drop("ids")
    with_offsets = token_files.with_stream_start(checksummed, output_dir)
    return with_offsets.select("doc_id", "start", "n_tokens", "ids_crc32")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier, holding out 20% of the labels, and score every document."""
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    model = quality_classifier.fit_classifier(docs, labels.filter(~_is_held_out()))
    return quality_classifier.score_documents(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a mixture with cyclic source weights 1, 2, 3."""
    return compute_mixture_amounts(read_corpus(spark, data_dir))


def compute_mixture_amounts(docs: DataFrame) -> DataFrame:
    """Return per-document ``size``, ``taken`` and ``first_slot``, with source size and target."""
    sizes, targets, mixture = build_cyclic_mixture(docs)
    join_key = null_safe_key("source")
    return skew_join(
        mixing.with_amounts_taken(sizes, mixture).withColumn("key", join_key),
        targets.withColumn("key", join_key).drop("source"),
        ["key"],
        spread=["doc_id"],
    ).select("doc_id", "size", "source_size", "target", "taken", "source", "first_slot")


def build_cyclic_mixture(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return document word counts, source targets and the mixture for cyclic weights 1, 2, 3."""
    sizes = mixing.compute_document_sizes(docs)
    targets = mixing.compute_source_targets(sizes, mixing.assign_cyclic_weights(sizes))
    return (
        sizes,
        targets,
        mixing.build_mixture(sizes, targets, mixing.choose_block_size(targets)),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what five cleaning filters remove per source at each step of all 120 orderings.

    A rejects short texts, B repetitive texts, C texts with too many capitals, D texts with markup
    symbols, and E duplicates of an earlier document.
    """
    text, all_words = col("text"), words("text")
    fail_conditions = {
        "A": size(all_words) < 200,
        "B": 2 * size(array_distinct(all_words)) < size(all_words),
        "C": 50 * regexp_count(text, lit("[A-Z]")).cast("long") > length(text),
        "D": text.rlike("[#$%&*|]"),
    }
    source = coalesce(col("source"), lit(""))
    results = filter_audit.evaluate_filters(
        read_corpus(spark, data_dir), fail_conditions, source, "E"
    )
    label_conditions = {"good": col("quality") == 1, "toxic": col("toxic") == 1}
    labelled = filter_audit.with_labels(
        results, read_corpus(spark, data_dir, "labels"), label_conditions
    )
    return filter_audit.audit_filter_orders(labelled, "ABCDE", list(label_conditions))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license phrase positions and all licenses matched by templates."""
    scanned = license_scan.scan_licenses(read_corpus(spark, data_dir))
    phrases = F.filter("matches", lambda match: match["kind"] == "phrase")
    return scanned.withColumn("phrases", phrases).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.start_word").alias("first_word"),
        array_max("phrases.start_word").alias("last_word"),
        array_join(license_scan.distinct_labels(col("phrases")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words for each language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts of its
    weakest split, and ``n`` is the language's total word count.
    """
    ranked = collocations.mine_collocations(read_corpus(spark, data_dir))
    count_columns = [
        "count AS a",
        "first_count AS l",
        "rest_count AS r",
        "language_words AS n",
    ]
    top_ranked = ranked.filter(col("rank") <= MAX_COLLOCATIONS)
    return top_ranked.selectExpr("lang", "rank", "phrase", *count_columns, "score")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
