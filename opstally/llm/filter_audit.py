"""Audit what each filter in a cleaning pipeline removes, for every ordering of the filters.

A document's outcome depends only on its *bitmask* of failed filters and assigned labels. Each mask
maps to one packed integer with a field for every outcome, step and ordering. Summing these
integers over the documents in a ``part`` group updates all of its counters at once, so the texts
are scanned once regardless of the number of orderings.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    sha2,
    struct,
    unhex,
    when,
)

from opstally.llm.corpus import select_texts
from opstally.operators.joins import skew_join
from opstally.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Seven filters have 5,040 orderings, which produces 35,280 output rows per group.
MAX_FILTERS = 7
MAX_LABELS = 8
_COUNTER_DTYPE = np.dtype("<i8")
_PACKED_CACHE_BYTES = 64 << 20


class PackedCounters:
    """Layout of the packed integers: one 64-bit field per outcome, ordering and step.

    Bit ``i`` of a mask is set if filter ``i`` fails; the higher bits represent the labels.
    """

    def __init__(self, filters: Sequence[str], labels: Sequence[str] = ()):
        if not 1 <= len(filters) <= MAX_FILTERS or len(labels) > MAX_LABELS:
            raise ValueError(
                f"Give 1 to {MAX_FILTERS} filters and at most {MAX_LABELS} labels"
            )
        self.filters = list(filters)
        self.labels = list(labels)
        self.orders = np.array(list(permutations(range(len(filters)))))
        label_outcomes = [f"{label}_lost" for label in labels]
        self.outcomes = [
            "kept",
            "removed",
            "redundant",
            "unique_fails",
            *label_outcomes,
            "shapley",
        ]

    def pack(self, mask: int) -> int:
        """Return the packed counter increments for one document with this mask."""
        bits = (mask >> np.arange(len(self.filters) + len(self.labels))) & 1
        failure_bits, label_bits = np.split(bits, [len(self.filters)])
        step_failures = failure_bits[self.orders]
        cumulative_failures = step_failures.cumsum(axis=1)
        removed = step_failures * (cumulative_failures == 1)
        removals_by_filter = np.bincount(
            self.orders[removed == 1], minlength=len(self.filters)
        )
        fields = [
            cumulative_failures == 0,
            removed,
            step_failures - removed,
            step_failures * (failure_bits.sum() == 1),
            *[removed * has_label for has_label in label_bits],
            removals_by_filter[self.orders],
        ]
        return int.from_bytes(
            np.stack(fields).astype(_COUNTER_DTYPE).tobytes(), "little"
        )

    def unpack(self, total: int, num_docs: int) -> dict[str, np.ndarray]:
        """Unpack a sum over ``num_docs`` documents into each outcome's counters by ordering and step.

        A document adds at most the number of orderings to a field, so the overflow check rules out
        any carry between fields.
        """
        if num_docs * len(self.orders) > np.iinfo(_COUNTER_DTYPE).max:
            raise OverflowError(
                f"The counters of {num_docs} documents do not fit into 64 bits"
            )
        num_bytes = len(self.outcomes) * self.orders.size * _COUNTER_DTYPE.itemsize
        fields = np.frombuffer(total.to_bytes(num_bytes, "little"), _COUNTER_DTYPE)
        return dict(zip(self.outcomes, fields.reshape(len(self.outcomes), -1)))

    def steps(self) -> dict[str, pa.Array]:
        """Return the ``filter_order``, ``step`` and ``filter`` columns that identify each counter."""
        separator = "" if all(len(name) == 1 for name in self.filters) else ">"
        orders = list(permutations(self.filters))
        return {
            "filter_order": pa.array(
                [separator.join(order) for order in orders for _ in order]
            ),
            "step": pa.array(
                [*range(1, len(self.filters) + 1)] * len(orders), pa.int32()
            ),
            "filter": pa.array([name for order in orders for name in order]),
        }


def evaluate_filters(
    docs_df: DataFrame,
    fail_conditions: Mapping[str, Column],
    group_col: Column,
    dedup_filter: str | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``part`` and one boolean column per filter, true if the row fails it.

    ``fail_conditions`` are evaluated on the full ``text``, with null replaced by an empty string.
    ``dedup_filter`` names an additional filter that a row fails if a smaller ``doc_id`` in any
    group has the same text. Repeated rows share an id, so they are not duplicates of each other.
    """
    texts_df = select_texts(docs_df, group_col.alias("part"))
    failure_cols = [
        condition.alias(name) for name, condition in fail_conditions.items()
    ]
    if dedup_filter is None:
        return texts_df.select("doc_id", "part", *failure_cols)
    digest = unhex(sha2("text", 256)).alias("_digest")
    results_df = materialize(
        texts_df.select("doc_id", "part", *failure_cols, digest), "filter-verdicts"
    )
    duplicates_df = materialize(
        results_df.groupBy("_digest")
        .agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last"))
        .filter("_first < _last")
        .drop("_last"),
        "shared-texts",
    )
    is_duplicate = coalesce(col("doc_id") > col("_first"), lit(False)).alias(
        dedup_filter
    )
    joined_df = skew_join(results_df, duplicates_df, ["_digest"], spread=["doc_id"])
    return joined_df.select("doc_id", "part", *fail_conditions, is_duplicate)


def with_labels(
    results_df: DataFrame, labels: DataFrame, label_conditions: Mapping[str, Column]
) -> DataFrame:
    """Add a flag per condition, true if any ``labels`` row with the same ``doc_id`` meets it."""
    label_flags_df = labels.groupBy("doc_id").agg(
        *[
            bool_or(condition).alias(name)
            for name, condition in label_conditions.items()
        ]
    )
    return results_df.join(label_flags_df, "doc_id", "left").fillna(
        False, list(label_conditions)
    )


def audit_filter_orders(
    results_df: DataFrame, filters: Sequence[str], labels: Sequence[str] = ()
) -> DataFrame:
    """Return one row of counts per ``part``, ``filter_order`` and ``step``, with its ``filter``.

    ``filters`` and ``labels`` name boolean columns of ``results_df``; null is treated as false.
    Every input row is counted, including repeated rows, and zero counts are included in the output.
    A null ``part`` forms its own group, and empty input produces empty output.

    - ``kept``: rows remaining after this step. ``removed``: rows removed by this step.
    - ``redundant``: rows that fail this filter but were removed by an earlier step.
      ``unique_fails``: rows that fail only this filter.
    - ``<label>_lost``: rows with that label removed by this step.
    - ``shapley``: rows removed by this filter, summed over all orderings. Dividing by the number of
      orderings gives the filter's Shapley value, its share of all removed rows.
    """
    counters = PackedCounters(filters, labels)
    flag_cols = [*filters, *labels]
    mask = sum(
        when(col(name), 1 << bit).otherwise(0) for bit, name in enumerate(flag_cols)
    )
    return sum_packed_counters(
        results_df.groupBy("part", mask.alias("mask")).count(), counters
    )


def sum_packed_counters(counts_df: DataFrame, counters: PackedCounters) -> DataFrame:
    """Build the audit from a document ``count`` per ``part`` and ``mask``.

    Regardless of its size, a group sends at most one (mask, count) pair per possible mask to the
    Python worker.
    """

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        packed_bytes = (
            len(counters.outcomes) * counters.orders.size * _COUNTER_DTYPE.itemsize
        )
        cached_pack = functools.lru_cache(
            math.ceil(_PACKED_CACHE_BYTES / packed_bytes)
        )(counters.pack)
        steps = counters.steps()
        for batch in batches:
            for group, mask_counts in zip(batch["part"], batch["masks"].to_pylist()):
                total = sum(count * cached_pack(mask) for mask, count in mask_counts)
                outcomes = counters.unpack(
                    total, sum(count for _, count in mask_counts)
                )
                group_values = pa.repeat(group, counters.orders.size)
                yield pa.record_batch({"part": group_values, **steps, **outcomes})

    masks_col = map_from_entries(collect_list(struct("mask", "count"))).alias("masks")
    outcome_fields = ", ".join(f"`{outcome}` long" for outcome in counters.outcomes)
    schema = (
        f"part string, filter_order string, step int, filter string, {outcome_fields}"
    )
    grouped_df = counts_df.groupBy(col("part").cast("string").alias("part")).agg(
        masks_col
    )
    audit_df = grouped_df.mapInArrow(aggregate_batches, schema)
    return audit_df.select("part", "filter_order", "step", *counters.outcomes, "filter")
