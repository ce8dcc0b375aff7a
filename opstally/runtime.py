"""Spark session setup, configuration helpers and shared scratch storage."""

from __future__ import annotations

import functools
import sys
import tempfile
import threading
import uuid
import weakref
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from opstally.storage import Location

Result = TypeVar("Result")

ROWS_PER_TASK_CONF = "spark.opstally.rowsPerTask"
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site costs several JVM calls for every column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Spark's default timestamp encoding has no statistics, which prevents file skipping on time filters.
_TIMESTAMP_PUSHDOWN_CONFIG = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

_fallback_lock = threading.Lock()
_fallback_ref_counts: Counter[tuple[int, str]] = Counter()
_scratch_locations: weakref.WeakKeyDictionary[DataFrame, Location] = (
    weakref.WeakKeyDictionary()
)
_scratch_scope: ContextVar[list[DataFrame]] = ContextVar("scratch_scope")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. All jobs also accept an externally created session."""
    builder = SparkSession.builder.appName("opstally")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def fallback_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session.

    Contexts may overlap across threads; a setting is unset when the last context using it exits.
    """
    with _fallback_lock:
        keys = [
            key
            for key in settings
            if _fallback_ref_counts[id(spark), key] or spark.conf.get(key, None) is None
        ]
        for key in keys:
            spark.conf.set(key, settings[key])
            _fallback_ref_counts[id(spark), key] += 1
    try:
        yield
    finally:
        with _fallback_lock:
            for key in keys:
                _fallback_ref_counts[id(spark), key] -= 1
                if not _fallback_ref_counts[id(spark), key]:
                    del _fallback_ref_counts[id(spark), key]
                    spark.conf.unset(key)


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a skewed key is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_CONF, "100000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that adaptive query execution cannot resize.

    In local mode, this defaults to the number of cores instead of Spark's default of 200.
    """
    if _is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_CONF, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_CONF))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder in the shared space that ``spark.checkpoint.dir`` points to."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return (
            f"{checkpoint_dir.rstrip('/')}/opstally-{spark.sparkContext.applicationId}"
        )
    if not _is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_scratch_dir().name


@functools.cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="opstally-", ignore_cleanup_errors=True)


def write_parquet(
    df: DataFrame,
    output_dir: str,
    partition_by: Sequence[str] = (),
    append: bool = False,
    **options: str,
) -> None:
    """Write ``df`` as Parquet, failing if ``output_dir`` exists unless ``append`` is set."""
    if append:
        # A unique attempt ID stops Hadoop from committing task files left by a killed run.
        options["mapreduce.job.application.attempt.id"] = str(uuid.uuid4().int % 2**31)
    writer = df.write.mode("append" if append else "error").options(**options)
    with fallback_settings(df.sparkSession, _TIMESTAMP_PUSHDOWN_CONFIG):
        writer.partitionBy(*partition_by).parquet(output_dir)


def materialize(
    df: DataFrame, prefix: str, session: SparkSession | None = None, **options: str
) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, using ``session`` if given.

    This truncates the lineage, survives executor loss, and gives Spark accurate size statistics.
    The data is kept until it is released or the application exits.
    """
    spark = session or df.sparkSession
    path = new_scratch_path(spark, prefix)
    write_parquet(df, path, **options)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _scratch_locations[materialized_df] = Location(spark, path)
    _scratch_locations[materialized_df].delete_on_exit()
    _scratch_scope.get([]).append(materialized_df)
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from ``materialize``. They must not be read again."""
    for df in dfs:
        _scratch_locations.pop(df).delete()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release all DataFrames materialized within this context on exit."""
    materialized_dfs: list[DataFrame] = []
    token = _scratch_scope.set(materialized_dfs)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        release_materialized(
            *[df for df in materialized_dfs if df in _scratch_locations]
        )


def materialize_result(build_df: Callable[[], DataFrame], prefix: str) -> DataFrame:
    """Materialize the result of ``build_df`` and release its materialized intermediates."""
    with scratch_scope():
        result_df = materialize(build_df(), prefix)
        _scratch_scope.get().pop()
    _scratch_scope.get([]).append(result_df)
    return result_df


def run_together(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, wait for all, and raise the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with its tasks, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
