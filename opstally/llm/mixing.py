"""Mix sources to target weights on a low-discrepancy schedule, using only DataFrame functions.

Each source's documents are shuffled, concatenated and split into fixed-size blocks. Slot i of the
mixture is assigned to the source whose cumulative weight interval contains the i-th van der Corput
point, so the source proportions hold throughout the mixture as well as overall. A source
contributes exactly one block per assigned slot. Ranks and offsets are computed across partitions,
so no single task has to process an entire source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    size,
    struct,
    try_divide,
    xxhash64,
)

from opstally.llm.corpus import null_safe_key, select_texts, words
from opstally.operators.joins import skew_join
from opstally.operators.ordering import with_rank, with_running_totals
from opstally.runtime import materialize

# A source's allocation is off by at most a few slots; this keeps the error to about 1% of its share.
_SLOTS_FOR_SMALLEST_TARGET = 512
_MAX_SLOTS_FOR_BLOCK_SIZING = 1 << 20


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, ``source`` and ``size`` in words. A null text has size 0.

    Rows with the same id and source count as one document, and their sizes are summed.
    """
    grouped = select_texts(docs, "source").groupBy("doc_id", "source")
    return materialize(
        grouped.agg(F.sum(size(words("text"))).alias("size")), "document-sizes"
    )


def assign_cyclic_weights(
    sizes: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order, nulls last."""
    ranked = with_rank(
        sizes.select("source").distinct(), [], [asc_nulls_last("source")]
    )
    cycle_index = ((col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", lit([float(weight) for weight in cycle])[cycle_index].alias("weight")
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget_share: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Return each ``source`` with its ``source_size``, ``target`` and contribution ``cap``.

    The budget, ``budget_share`` of the total size, is allocated by weight. Each target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed until no cap is exceeded.
    A source without a positive weight gets a target of 0; multiple weights for a source are summed.
    """
    sources = materialize(
        sizes.select("source", "size")
        .unionByName(weights.select("source", "weight"), allowMissingColumns=True)
        .groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.sum("weight").alias("weight"))
        .filter(col("source_size").isNotNull())
        .withColumn("weight", greatest("weight", lit(0.0)))
        .withColumn("cap", col("source_size") * max_epochs),
        "sources",
    )
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()

    # Water-filling: sources saturate in order of cap / weight. The remaining budget per unit weight
    # rises with each source whose cap is binding and then falls, so its maximum is the fill level.
    running_totals = with_running_totals(
        sources.filter("weight > 0").withColumn("room", col("cap") / col("weight")),
        [],
        ["room", "source"],
        {"caps": col("cap"), "weights": col("weight")},
    )
    remaining_budget = budget_share * (total_size or 0) - (col("caps") - col("cap"))
    remaining_weight = (total_weight or 0.0) - (col("weights") - col("weight"))
    fill_level = (
        running_totals.agg(
            F.max(try_divide(remaining_budget, remaining_weight))
        ).first()[0]
        or 0.0
    )
    target = least(col("cap").cast("double"), fill_level * col("weight"))
    return sources.select("source", "source_size", target.alias("target"), "cap")


def choose_block_size(targets: DataFrame, max_block_size: int = 1024) -> int:
    """Choose a block size that is small relative to the smallest target.

    The size is increased, up to ``max_block_size``, if it would require more than 2^20 slots.
    """
    min_target, total_target = (
        targets.filter("target > 0").agg(F.min("target"), F.sum("target")).first()
    )
    preferred_size = (min_target or 0) / _SLOTS_FOR_SMALLEST_TARGET
    return int(
        min(
            max(preferred_size, (total_target or 0) / _MAX_SLOTS_FOR_BLOCK_SIZING, 1),
            max_block_size,
        )
    )


def build_mixture(
    sizes: DataFrame, targets: DataFrame, block_size: int = 1024, seed: int = 0
) -> DataFrame:
    """Build the mixture, with one row per document segment in a block.

    Each row places ``length`` of the ``size`` units of ``doc_id``, beginning at ``start``, at
    ``offset`` in the block for ``slot``. ``epoch`` counts earlier passes over its ``source``.

    There are just enough slots to cover the targets, and each source lands within a few blocks of
    its target. A source that reaches its cap ends with a partial block and leaves its remaining
    slots empty. No document repeats until all others from its source have been used, and documents
    of size 0 are skipped. The result is deterministic for the same rows and seed; ties are broken
    by the smaller ``doc_id``.
    """
    sources = targets.select(
        null_safe_key("source").alias("key"),
        "source_size",
        "cap",
        F.round("target").cast("long").alias("weight"),
    ).filter("weight > 0")
    slots = materialize(_schedule_slots(sources, block_size), "slots").filter(
        (col("rank") - 1) * block_size < col("cap")
    )
    quota = least(count("*") * block_size, F.min("cap")).alias("quota")
    quotas = materialize(slots.groupBy("key", "source_size").agg(quota), "quotas")
    blocks = slots.select(
        "key", "source_size", (col("rank") - 1).alias("block")
    ).withColumns(
        {
            "lap": floor(col("block") * block_size / col("source_size")),
            "lot": xxhash64(lit(seed), "key", "block"),
        }
    )
    shuffled_blocks = with_rank(blocks, ["key"], ["lap", "lot", "block"]).select(
        "key", "rank", "block"
    )
    block_slots = slots.join(shuffled_blocks, ["key", "rank"]).select(
        "key", "block", "slot"
    )
    return (
        _assign_documents_to_blocks(sizes, quotas, block_size, seed)
        .join(block_slots, ["key", "block"])
        .select(
            "slot", "offset", "source", "doc_id", "size", "epoch", "start", "length"
        )
    )


def with_amounts_taken(sizes: DataFrame, mixture: DataFrame) -> DataFrame:
    """Add each document's sampled amount (``taken``, including repeats) and ``first_slot`` to ``sizes``."""
    segments = mixture.select("doc_id", "source", "length", "slot")
    return (
        sizes.select("doc_id", "source", "size")
        .unionByName(segments, allowMissingColumns=True)
        .groupBy("doc_id", "source")
        .agg(
            F.sum("size").alias("size"),
            coalesce(F.sum("length"), lit(0)).alias("taken"),
            F.min("slot").alias("first_slot"),
        )
    )


def order_by_mixture(docs: DataFrame, mixture: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` unchanged and in slot order, once per occurrence in the mixture.

    Each source's last document may be partly sampled; it is included if at least half is sampled.
    """
    join_key = null_safe_key("source").alias("key")
    occurrences = (
        mixture.groupBy("doc_id", join_key, "size", "epoch")
        .agg(
            F.sum("length").alias("taken"),
            F.min(struct("slot", "offset")).alias("place"),
        )
        .filter("2 * taken >= size")
        .select("doc_id", "key", "place.*")
    )
    rows = docs.select("doc_id", join_key, struct("*").alias("row"))
    return (
        rows.join(occurrences, ["doc_id", "key"])
        .orderBy("slot", "offset")
        .select("row.*")
    )


def _schedule_slots(sources: DataFrame, block_size: int) -> DataFrame:
    """Assign each ``slot`` to a source and add its ``rank`` among that source's slots.

    Points and cumulative weights are integer multiples of 2^-bits, so comparisons are exact. The
    range join uses as many equal-width bins (``cell``) as there are sources, so it compares at most
    two pairs per point on average, and its small side does not grow with the corpus.
    """
    total_weight, num_sources = sources.selectExpr(
        "coalesce(sum(weight), 0)", "count(*)"
    ).first()
    num_slots = -(-total_weight // block_size)
    bits = max(num_slots - 1, 1).bit_length()
    cell_width = (1 << bits) // max(num_sources, 1) + 1
    points = (
        sources.sparkSession.range(num_slots)
        .select(col("id").alias("slot"), _radical_inverse("id", bits).alias("point"))
        .withColumn("cell", expr(f"point DIV {cell_width}"))
    )

    def scale_to_point(weight_expr: str) -> Column:
        return expr(
            f"(CAST({weight_expr} AS decimal(19)) * {1 << bits} + {total_weight - 1}) DIV {total_weight}"
        )

    bounds = {
        "lower": scale_to_point("reached - weight"),
        "upper": scale_to_point("reached"),
    }
    intervals = (
        with_running_totals(sources, [], ["key"], {"reached": col("weight")})
        .withColumns(bounds)
        .filter("lower < upper")
        .withColumn("cell", _explode_overlapping_cells("lower", "upper", cell_width))
    )
    candidates = skew_join(points, intervals, ["cell"], spread=["slot"], how="inner")
    assigned = candidates.filter("lower <= point AND point < upper")
    return with_rank(
        assigned.select("key", "source_size", "cap", "slot"), ["key"], ["slot"]
    )


def _radical_inverse(index: str, bits: int) -> Column:
    """Return the van der Corput point for ``index``, scaled by 2^bits, by reversing its bits."""
    return expr(
        " | ".join(f"((({index} >> {k}) & 1) << {bits - 1 - k})" for k in range(bits))
    )


def _explode_overlapping_cells(lower: str, upper: str, width: int) -> Column:
    return expr(f"explode(sequence({lower} DIV {width}, ({upper} - 1) DIV {width}))")


def _assign_documents_to_blocks(
    sizes: DataFrame, quotas: DataFrame, block_size: int, seed: int
) -> DataFrame:
    keyed_sizes = sizes.filter("size > 0").select(
        "doc_id", "source", "size", null_safe_key("source").alias("key")
    )
    doc_epochs = (
        skew_join(keyed_sizes, quotas, ["key"], spread=["doc_id"], how="inner")
        .withColumn(
            "epoch", expr("explode(sequence(0, int((quota - 1) DIV source_size)))")
        )
        .withColumn("lot", xxhash64(lit(seed), "epoch", "doc_id"))
    )
    segments = (
        with_running_totals(
            doc_epochs, ["key"], ["epoch", "lot", "doc_id"], {"upper": col("size")}
        )
        .withColumn("lower", col("upper") - col("size"))
        .filter("lower < quota")
        .withColumn("upper", least("upper", "quota"))
        .withColumn("block", _explode_overlapping_cells("lower", "upper", block_size))
    )
    block_start = col("block") * block_size
    start = greatest("lower", block_start)
    end = least("upper", block_start + block_size)
    return segments.withColumns(
        {
            "offset": start - block_start,
            "start": start - col("lower"),
            "length": end - start,
        }
    )
