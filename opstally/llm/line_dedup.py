"""Deduplicate lines across documents using only DataFrame functions.

Duplicate detection shuffles 128-bit line hashes instead of text, and produces a
run-length encoded bitmap per document.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_repeat,
    broadcast,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    first,
    flatten,
    get,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from opstally.llm.corpus import WHITESPACE, bind_once, split_lines, select_texts
from opstally.runtime import materialize, get_shuffle_partitions

_HASH_COLUMNS = ["hash_high", "hash_low"]
_SAMPLES_PER_SALT_BUCKET = 100


def compute_keep_bitmaps(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Return ``doc_id`` and ``keep_runs`` for each document that has lines to drop.

    The deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. A key of
    at least ``min_length`` characters is kept only in the smallest ``doc_id`` that contains it,
    where it may repeat. ``keep_runs`` is the line bitmap, encoded as alternating run lengths:
    kept, dropped, kept, and so on. Lines after the last run are kept.

    Rows that share a ``doc_id`` count as one document and are not deduplicated against each other.
    """
    occurrences = materialize(
        _explode_line_occurrences(docs, min_length), "line-hashes"
    )
    duplicates = _with_first_doc_id(occurrences).filter(
        col("doc_id") != col("first_doc_id")
    )
    dropped = duplicates.groupBy("doc_id").agg(
        collect_set("position").alias("positions")
    )
    return dropped.select(
        "doc_id", _run_length_encode(col("positions")).alias("keep_runs")
    )


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` with a non-null id, with dropped lines removed from ``text``.

    Adds ``n_lines`` (before dropping), ``n_dropped`` and ``keep_runs``, replacing any existing
    columns with those names. A null text stays null and counts as one line; a text with all lines
    dropped becomes empty. Duplicate rows are preserved, and each uses its document's bitmap.
    """
    rows = docs.select("doc_id", struct("*").alias("row")).dropna(subset="doc_id")
    runs = coalesce("keep_runs", array().cast("array<int>"))
    doc_columns = [name for name in docs.columns if name.lower() != "keep_runs"]
    joined = rows.join(bitmaps, "doc_id", "left").select(
        *[col("row")[name].alias(name) for name in doc_columns], runs.alias("keep_runs")
    )
    dropped_runs = F.filter("keep_runs", lambda _, i: i % 2 == 1)
    return joined.withColumns(
        {
            "n_lines": size(split_lines(coalesce("text", lit("")))).cast("long"),
            "n_dropped": aggregate(
                dropped_runs, lit(0).cast("long"), lambda acc, x: acc + x
            ),
            "text": when(size("keep_runs") == 0, col("text")).otherwise(
                array_join(_filter_by_runs(split_lines("text"), col("keep_runs")), "\n")
            ),
        }
    )


def remove_repeated_lines(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Deduplicate lines across ``docs`` by computing and applying their keep bitmaps."""
    return apply_keep_bitmaps(docs, compute_keep_bitmaps(docs, min_length))


def _explode_line_occurrences(docs: DataFrame, min_length: int) -> DataFrame:
    return (
        select_texts(docs)
        .select("doc_id", posexplode(split_lines("text")).alias("position", "line"))
        .withColumn("line", btrim("line", lit(WHITESPACE)))
        .filter(length("line") >= min_length)
        .withColumn("key", _ascii_lower(col("line")))
        .select(
            xxhash64("key").alias("hash_high"),
            xxhash64(lit(1), "key").alias("hash_low"),
            "doc_id",
            "position",
        )
    )


def _ascii_lower(text: Column) -> Column:
    # ``lower`` is many times faster than ``translate`` and is equivalent for ASCII-only text.
    return when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _with_first_doc_id(occurrences: DataFrame) -> DataFrame:
    """Add ``first_doc_id`` using one range shuffle, whose sort order the window reuses."""
    salt = pmod(xxhash64("doc_id", "position"), coalesce("lanes", lit(1)))
    partition_keys = [*_HASH_COLUMNS, "lane"]
    running_window = (
        Window.partitionBy(partition_keys)
        .orderBy("doc_id", "position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        occurrences.join(
            broadcast(_find_skewed_lines(occurrences)), _HASH_COLUMNS, "left"
        )
        .withColumn("lane", salt)
        .repartitionByRange(*partition_keys)
        .sortWithinPartitions(*partition_keys, "doc_id", "position")
        .withColumn(
            "first_doc_id",
            coalesce("first_doc_id", first("doc_id").over(running_window)),
        )
    )


def _find_skewed_lines(occurrences: DataFrame) -> DataFrame:
    """Return skewed line hashes with their salt bucket count (``lanes``) and ``first_doc_id``.

    A hash is skewed if it would fill half a partition, so there are at most twice as many as
    there are partitions. Skew is estimated from a sample, which affects only how rows are
    distributed; ``first_doc_id`` is computed from all rows.
    """
    num_partitions = get_shuffle_partitions(occurrences.sparkSession)
    fraction = min(
        1.0, 2 * num_partitions * _SAMPLES_PER_SALT_BUCKET / max(occurrences.count(), 1)
    )
    skewed_hashes = (
        occurrences.filter(
            pmod(xxhash64("doc_id", "position"), 2**40) < fraction * 2**40
        )
        .groupBy(_HASH_COLUMNS)
        .agg(ceil(count("*") / _SAMPLES_PER_SALT_BUCKET).alias("lanes"))
        .filter(col("lanes") > 1)
        .orderBy(desc("lanes"), *_HASH_COLUMNS)
        .limit(2 * num_partitions)
    )
    return (
        occurrences.join(broadcast(skewed_hashes), _HASH_COLUMNS)
        .groupBy(*_HASH_COLUMNS, "lanes")
        .agg(F.min("doc_id").alias("first_doc_id"))
    )


def _run_length_encode(dropped: Column) -> Column:
    next_positions = transform(dropped, lambda position: position + 1)
    boundaries = concat(
        array_except(dropped, next_positions), array_except(next_positions, dropped)
    )
    return bind_once(
        sort_array(boundaries),
        lambda run_ends: transform(
            run_ends, lambda end, i: end - coalesce(get(run_ends, i - 1), lit(0))
        ),
    )


def _filter_by_runs(items: Column, runs: Column) -> Column:
    return bind_once(
        flatten(
            transform(runs, lambda run_length, i: array_repeat(i % 2 == 0, run_length))
        ),
        lambda keep_mask: F.filter(
            items, lambda _, i: coalesce(get(keep_mask, i), lit(True))
        ),
    )
