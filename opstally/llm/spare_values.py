"""Assign unused surrogates to entities whose initial surrogate collided.

The values of each format are enumerated in a key-dependent order. Pending entities and unused
values are ranked separately and joined on rank, so even a nearly exhausted format is fully
allocated within a few rounds.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, struct

from opstally.llm.lookalikes import (
    NAME_KINDS,
    SurrogateGenerator,
    format_capacity,
    widen_format,
)
from opstally.operators.joins import skew_join
from opstally.operators.ordering import with_rank
from opstally.runtime import (
    materialize,
    materialize_result,
    register_pickle_by_value,
    get_shuffle_partitions,
)

register_pickle_by_value(__name__)

_FORMAT_KEYS = ["kind", "shape"]
_VALUES_PER_ROW = 1024
_GROWTH_FACTOR = 8


def assign_unused_values(
    pending_df: DataFrame, used_df: DataFrame, surrogator: SurrogateGenerator
) -> DataFrame:
    """Return ``entity``, ``shape`` and ``attempt`` of an unused value for each pending entity.

    ``used_df`` holds the ``spelling`` of every value in use. Entities fall back to a wider format
    of the same kind (see ``widen_format``), with a warning, only when their format is exhausted.
    """
    assigned_df = pending_df.select(
        "entity", "shape", lit(0).cast("long").alias("attempt")
    ).limit(0)
    pending_df = pending_df.select(
        "entity", *_FORMAT_KEYS, lit(2).cast("long").alias("values_to_try")
    )
    while not pending_df.isEmpty():
        candidates_df = materialize_result(
            lambda: _find_candidate_values(pending_df, used_df, surrogator),
            "spare-values",
        )
        # Two formats can produce the same value, so keep only one candidate per value.
        first_candidate = F.min(struct("entity", "shape", "attempt")).alias("first")
        accepted_df = (
            candidates_df.filter("spelling IS NOT NULL")
            .groupBy("spelling")
            .agg(first_candidate)
        )
        assigned_df = assigned_df.unionByName(accepted_df.select("first.*"))
        used_df = used_df.unionByName(accepted_df.select("spelling"))
        unassigned_df = candidates_df.join(
            accepted_df.select("first.entity"), "entity", "left_anti"
        )
        pending_df = materialize(_prepare_next_round(unassigned_df), "waiting-entities")
        widened_df = pending_df.filter("widened").filter(~col("kind").isin(*NAME_KINDS))
        for kind, count in widened_df.groupBy("kind").count().collect():
            warnings.warn(
                f"A format of {kind} is used up; {count} values take a wider one"
            )
    return assigned_df


def _find_candidate_values(
    pending_df: DataFrame, used_df: DataFrame, surrogator: SurrogateGenerator
) -> DataFrame:
    """Match each pending entity to an unused ``spelling``, or null if too few were found.

    ``tried`` is the number of values searched in the entity's format.
    """

    def generate_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind, shape, first_attempt in zip(*batch.to_pydict().values()):
                attempts = range(
                    first_attempt,
                    min(
                        first_attempt + _VALUES_PER_ROW,
                        format_capacity(kind, shape) + 1,
                    ),
                )
                values = [
                    surrogator.draw(b"", kind, shape, attempt) for attempt in attempts
                ]
                if values:
                    format_columns = {
                        "kind": [kind] * len(values),
                        "shape": [shape] * len(values),
                    }
                    digests = list(map(surrogator.digest, values))
                    yield pa.record_batch(
                        {**format_columns, "attempt": attempts, "spelling": digests}
                    )

    num_rows = ceil(F.sum("values_to_try") / _VALUES_PER_ROW)
    formats_df = pending_df.groupBy(_FORMAT_KEYS).agg(
        (num_rows * _VALUES_PER_ROW).alias("tried")
    )
    unused_df = (
        formats_df.selectExpr(
            *_FORMAT_KEYS, f"explode(sequence(1L, tried, {_VALUES_PER_ROW})) AS first"
        )
        .repartition(
            get_shuffle_partitions(pending_df.sparkSession), *_FORMAT_KEYS, "first"
        )
        .mapInArrow(
            generate_candidates,
            "kind string, shape string, attempt long, spelling binary",
        )
        .join(used_df, "spelling", "left_anti")
        .groupBy(*_FORMAT_KEYS, "spelling")
        .agg(F.min("attempt").alias("attempt"))
    )
    ranked_values_df = with_rank(
        materialize(unused_df, "free-values"), _FORMAT_KEYS, ["attempt"]
    )
    ranked_entities_df = with_rank(
        pending_df.select("entity", *_FORMAT_KEYS, "values_to_try"),
        _FORMAT_KEYS,
        ["entity"],
    )
    matched_df = ranked_entities_df.join(
        ranked_values_df, [*_FORMAT_KEYS, "rank"], "left"
    )
    return skew_join(matched_df, formats_df, _FORMAT_KEYS, spread=["entity"])


def _prepare_next_round(unassigned_df: DataFrame) -> DataFrame:
    """Increase the number of values to try, or widen the format if it is exhausted."""

    def expand_search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                row["widened"] = row.pop("tried") >= format_capacity(
                    row["kind"], row["shape"]
                )
                row["values_to_try"] *= _GROWTH_FACTOR
                if row["widened"]:
                    row |= {
                        "shape": widen_format(row["kind"], row["shape"]),
                        "values_to_try": 2,
                    }
            yield pa.RecordBatch.from_pylist(rows)

    failed_attempts_expr = "if(spelling IS NULL, tried, 0) AS tried"
    schema = (
        "entity binary, kind string, shape string, values_to_try long, widened boolean"
    )
    return unassigned_df.selectExpr(
        "entity", *_FORMAT_KEYS, "values_to_try", failed_attempts_expr
    ).mapInArrow(expand_search, schema)
