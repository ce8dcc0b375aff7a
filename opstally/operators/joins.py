"""Equi-join helpers for skewed keys and data skipping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    desc,
    expr,
    isnull,
    least,
    lit,
    pmod,
    xxhash64,
)

from opstally.runtime import rows_per_task, get_shuffle_partitions

# Any key ranked below this limit accounts for less than 0.01% of the rows.
_MAX_HOT_KEYS = 10_000
_SALT_BUCKETS_PER_PARTITION = 4


def skew_join(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    *,
    spread: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join skewed ``facts`` to a ``dimension`` that has few rows per key, salting the hot keys.

    Uses a plain join if ``facts`` is streaming or Spark's size estimate for either side is within
    the broadcast threshold. Otherwise, fact rows with a hot key are assigned to salt buckets by
    a hash of their ``spread`` columns, and only that key's dimension rows are replicated to each
    bucket. Unlike a random salt, the hash is deterministic across task retries. ``how`` is
    ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    join_keys = list(join_keys)
    if facts.isStreaming or _is_broadcastable(dimension) or _is_broadcastable(facts):
        return facts.join(dimension, join_keys, how)

    spark = facts.sparkSession
    key_hash = xxhash64(*[col(key).cast("string") for key in join_keys]).alias(
        "_key_hash"
    )
    num_buckets = least(
        ceil(col("count") / rows_per_task(spark)),
        lit(_SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)),
    )
    hot_keys = (
        facts.groupBy(key_hash)
        .count()
        .filter(num_buckets > 1)
        .orderBy(desc("count"), "_key_hash")
        .limit(_MAX_HOT_KEYS)
        .select("_key_hash", num_buckets.alias("_lanes"))
    )

    def with_bucket_count(df: DataFrame) -> DataFrame:
        joined = df.select("*", key_hash).join(broadcast(hot_keys), "_key_hash", "left")
        return joined.fillna({"_lanes": 1}).drop("_key_hash")

    salted = with_bucket_count(facts).withColumn(
        "_lane", pmod(xxhash64(*spread), "_lanes")
    )
    replicated = with_bucket_count(dimension).withColumn(
        "_lane", expr("explode(sequence(0L, _lanes - 1))")
    )
    return salted.join(replicated.drop("_lanes"), [*join_keys, "_lane"], how).drop(
        "_lane", "_lanes"
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with a null-safe match on all columns of ``keys_df``.

    Literal min/max filters on bigint, date and timestamp keys let the scan skip files.
    """
    if range_cols := [
        name
        for name, dtype in keys_df.dtypes
        if dtype in ("bigint", "date", "timestamp")
    ]:
        key_bounds = keys_df.agg(
            *[array(F.min(name), F.max(name)) for name in range_cols]
        ).toArrow()
        for name, bounds in zip(range_cols, key_bounds.columns):
            df = df.filter(isnull(name) | col(name).between(*bounds[0].as_py()))
    return df.join(
        keys_df.distinct(), _null_safe_join_condition(df, keys_df), "left_semi"
    )


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with no match in ``keys_df``, the complement of ``semi_join``."""
    return df.join(
        keys_df.distinct(), _null_safe_join_condition(df, keys_df), "left_anti"
    )


def _null_safe_join_condition(df: DataFrame, keys_df: DataFrame) -> list[Column]:
    return [df[name].eqNullSafe(keys_df[name]) for name in keys_df.columns]


def _is_broadcastable(df: DataFrame) -> bool:
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )
