"""Corpus table readers and column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    shiftrightunsigned,
    split,
    to_json,
    transform,
    xxhash64,
)

from opstally.functions.basics import ColumnOrName

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``labels`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def select_texts(docs_df: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Select ``doc_id``, the sanitized ``text`` and ``extra_cols``, dropping rows with a null id."""
    return docs_df.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text"), *extra_cols
    )


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def words(text: ColumnOrName) -> Column:
    """Tokenize the text on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def split_lines(text: ColumnOrName) -> Column:
    """Split the text on line feeds. An empty text yields one empty line."""
    return split(text, "\n")


def null_safe_key(*cols: ColumnOrName) -> Column:
    """Build a human-readable join key in which null matches null but never a string."""
    return to_json(array(*cols).cast("array<string>"))


def hash_sample(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample at most ``size`` rows by a hash of the unique ``key``, added as column ``lot``.

    Nearly all rows are filtered out before the shuffle, so the data collected in a single task
    does not grow with the input.
    """
    fraction = (2 * size + 100) / max(df.count(), 1)
    key_hash = shiftrightunsigned(xxhash64(lit(seed), key), 1)
    return (
        df.withColumn("lot", key_hash)
        .filter(key_hash < fraction * 2**63)
        .orderBy("lot", key)
        .limit(size)
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is used inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]
