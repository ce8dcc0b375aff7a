"""Pack documents into fixed-length training sequences, splitting only those that are too long.

Pieces are sorted by length and assigned round-robin to shards of bounded size, so each shard has
the same length distribution as the corpus. Each shard is bin-packed by an island-model grouping
genetic algorithm. An island is one Spark group, and the shuffle between epochs migrates its best
packing to the next island in a ring. The search uses only lengths, never ids or text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from opstally.llm.batches import (
    to_binary_array,
    split_batches,
    lengths_to_offsets,
    concat_ranges,
)
from opstally.llm.corpus import select_texts
from opstally.llm.grouping_ga import Island
from opstally.llm.tokenizing import CHUNK_BYTES, BroadcastEncoder
from opstally.operators.ordering import with_rank
from opstally.runtime import (
    materialize,
    register_pickle_by_value,
    get_shuffle_partitions,
)

register_pickle_by_value(__name__)

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_POPULATION_SCHEMA = """
    shard long, island int, place int, cost array<long>, lengths array<int>, bins array<int>"""


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. Each island of a shard produces ``births`` offspring per epoch."""

    shard_pieces: int = 4096
    islands: int = 3
    population: int = 5
    epochs: int = 3
    births: int = 50
    seed: int = 0


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, *, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` as little-endian
    unsigned 32-bit integers. Only a document's first piece can be shorter than ``capacity``. A null
    or empty text yields one piece containing just ``end_id``. Rows are not deduplicated.
    """
    encoder = BroadcastEncoder(docs.sparkSession, tokenizer_file)

    def split_into_pieces(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text", CHUNK_BYTES):
            ids, offsets = encoder.get().ids(chunk["text"], end_id)
            extra_pieces, remainder = np.divmod(np.diff(offsets) - 1, capacity)
            doc_idx = np.repeat(np.arange(len(chunk)), extra_pieces + 1)
            piece_idx = concat_ranges(0, extra_pieces + 1)
            lengths = np.where(piece_idx == 0, remainder[doc_idx] + 1, capacity)
            piece_offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_offsets[:-1] - offsets[doc_idx],
                    "length": lengths,
                    "ids": to_binary_array(
                        ids.astype("<u4", copy=False), piece_offsets
                    ),
                }
            )

    return select_texts(docs).mapInArrow(split_into_pieces, _PIECES_SCHEMA)


def pack_pieces(
    pieces: DataFrame, capacity: int = 1024, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Every row is packed, including duplicates, and offsets are contiguous from 0. Other columns
    pass through, but existing ``sequence_id`` and ``offset`` columns are replaced. No shard uses
    more sequences than best-fit decreasing would. Length ties are broken by id for determinism.
    """
    passthrough_cols = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    materialized_df = materialize(
        pieces.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("row_id")
        ),
        "pieces",
        compression="zstd",
    )
    lengths_df = materialized_df.select(
        "row_id", "row.doc_id", "row.piece", "row.length"
    )
    num_full, num_partial, num_total = lengths_df.agg(
        count_if(col("length") == capacity),
        count_if(col("length").between(1, capacity - 1)),
        F.count("*"),
    ).first()
    if num_full + num_partial < num_total:
        raise ValueError(f"Every piece must hold between 1 and {capacity} tokens")

    # Full pieces sort first. Each fills a whole sequence and uses its rank as the sequence id.
    num_shards = max(-(-num_partial // config.shard_pieces), 1)
    ranked_df = materialize(
        with_rank(
            lengths_df, [], [desc("length"), "doc_id", "piece", "row_id"]
        ).selectExpr(
            "row_id",
            "length",
            "rank - 1 AS rank",
            f"pmod(rank - 1 - {num_full}, {num_shards}) AS shard",
        ),
        "ranked-pieces",
    )
    items_df = ranked_df.filter(col("length") < capacity)
    bins_df = _evolve_packings(items_df, num_shards, capacity, config).selectExpr(
        f"{num_full} + bigint(item) * {num_shards} + shard AS rank",
        f"{num_full} + bigint(bin) * {num_shards} + shard AS sequence_id",
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy("rank")
    placements_df = (
        ranked_df.join(bins_df, "rank", "left")
        .withColumn("sequence_id", coalesce("sequence_id", "rank"))
        .withColumn("offset", F.sum("length").over(sequence_window) - col("length"))
    )
    return materialized_df.join(placements_df, "row_id").select(
        *[col("row")[name].alias(name) for name in passthrough_cols],
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _evolve_packings(
    items_df: DataFrame, num_shards: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return ``shard``, ``item`` and ``bin`` for each shard's best packing across its islands."""
    lengths = sort_array(collect_list(col("length").cast("int")), asc=False)
    population_df = (
        items_df.groupBy("shard")
        .agg(lengths.alias("lengths"))
        .withColumn("island", explode(sequence(lit(0), lit(config.islands - 1))))
    )
    # Rows are few but CPU-heavy, so set the partition count to stop AQE coalescing by size.
    num_tasks = min(
        num_shards * config.islands, get_shuffle_partitions(items_df.sparkSession)
    )
    next_island = (col("island") + 1) % config.islands
    target_islands = when(col("place") == 0, array("island", next_island)).otherwise(
        array("island")
    )
    for epoch in range(config.epochs):
        migrated_df = (
            population_df.withColumn("island", explode(target_islands))
            if epoch
            else population_df
        )
        population_df = (
            migrated_df.repartition(num_tasks, "shard", "island")
            .groupBy("shard", "island")
            .applyInArrow(_make_epoch_fn(epoch, capacity, config), _POPULATION_SCHEMA)
        )
    return (
        population_df.filter("place = 0")
        .groupBy("shard")
        .agg(min_by("bins", struct("cost", "island")).alias("bins"))
        .select("shard", posexplode("bins").alias("item", "bin"))
    )


def _make_epoch_fn(epoch: int, capacity: int, config: EvolutionConfig):
    def evolve_island(key, population):
        shard, island_id = (value.as_py() for value in key)
        lengths = population["lengths"].drop_null()[0].values.to_numpy()
        island = Island(lengths, capacity, [config.seed, shard, island_id, epoch])
        if epoch:
            packings = sorted(population["bins"].to_numpy(), key=np.ndarray.tobytes)
        else:
            packings = island.founders(config.population)
        packings = island.evolve(packings, config.population, config.births)
        count = len(packings)
        int_list_type = pa.list_(pa.int32())
        return pa.table(
            {
                "shard": pa.repeat(key[0], count),
                "island": pa.repeat(key[1], count),
                "place": pa.array(range(count), pa.int32()),
                "cost": [island.cost(packing) for packing in packings],
                "lengths": pa.array([lengths] + [None] * (count - 1), int_list_type),
                "bins": pa.array(
                    [packing.astype(np.int32) for packing in packings], int_list_type
                ),
            }
        )

    return evolve_island
