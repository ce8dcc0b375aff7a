"""Vectorized canonical, length-limited Huffman coding of token ids."""

from __future__ import annotations

import numpy as np

from opstally.llm.batches import lengths_to_offsets
from opstally.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# A code must fit into a 32-bit window that starts up to seven bits before it.
MAX_SUPPORTED_BITS = 25


def limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` by package-merge (Larmore and Hirschberg).

    When counts are tied, the earlier symbol gets the longer code. A single symbol gets one bit.
    """
    num_symbols = len(counts)
    if not 1 <= max_bits <= MAX_SUPPORTED_BITS or num_symbols > 2**max_bits:
        raise ValueError(
            f"{num_symbols} symbols cannot be coded with a limit of {max_bits} bits"
        )
    if num_symbols < 2:
        return np.ones(num_symbols, np.int64)

    order = np.argsort(counts, kind="stable")
    leaves = np.asarray(counts, np.int64)[order]
    packages, levels = leaves[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        merged = np.argsort(weights, kind="stable")
        levels.append(merged < num_symbols)
        packages = weights[merged[: len(merged) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(num_symbols, np.int64)
    num_selected = 2 * num_symbols - 2
    for is_leaf in reversed(levels):
        num_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[order[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths, assigning codes by length and then id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids = np.asarray(ids, np.int64)[order]
        lengths = np.asarray(lengths, np.int64)[order]
        self._width = int(lengths.max(initial=1))
        # Each code fills every lookup table entry that has it as a prefix.
        entry_counts = 1 << (self._width - lengths)
        self._id_at = np.repeat(ids.astype(np.uint32), entry_counts)
        self._length_at = np.repeat(lengths.astype(np.uint8), entry_counts)

        self._length_of = np.zeros(ids.max(initial=0) + 1, np.uint8)
        self._length_of[ids] = lengths
        self._code_of = np.zeros(len(self._length_of), np.uint64)
        self._code_of[ids] = lengths_to_offsets(entry_counts)[:-1].astype(
            np.uint64
        ) << (64 - self._width)

    def encode(self, ids: np.ndarray, block_tokens: int) -> tuple[bytes, np.ndarray]:
        """Encode one or more ids, returning the MSB-first bitstream and each block's bit offset."""
        lengths = self._length_of.take(ids)
        if not lengths.all():
            raise ValueError("An id has no code")
        offsets = lengths_to_offsets(lengths)
        starts = offsets[:-1]
        # Pack codes that start in the same 32-bit word into 64 bits; overflow goes to the next word.
        shifted = self._code_of.take(ids) >> (starts & 31).view(np.uint64)
        first_code_indices = np.flatnonzero(np.diff(starts >> 5, prepend=-1) != 0)
        packed = np.bitwise_or.reduceat(shifted, first_code_indices)
        words = np.append(packed >> 32, np.uint64(0))
        words[1:] |= packed & 0xFFFFFFFF
        return (
            words.astype(">u4").tobytes()[: (offsets[-1] + 7) // 8],
            starts[::block_tokens],
        )

    def decode(
        self, bitstream: bytes, block_offsets: np.ndarray, block_tokens: int, count: int
    ) -> np.ndarray:
        """Decode the first ``count`` ids of the blocks at ``block_offsets``, vectorized over blocks."""
        padded = bitstream + bytes(block_tokens * self._width // 8 + 8)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        bit_positions = np.array(block_offsets, np.int64)
        ids = np.empty((block_tokens, len(bit_positions)), np.uint32)
        for step in range(min(block_tokens, count)):
            window = windows.take(bit_positions >> 3) << (bit_positions & 7)
            table_indices = (window & 0xFFFFFFFF) >> (32 - self._width)
            ids[step] = self._id_at.take(table_indices)
            bit_positions += self._length_at.take(table_indices)
        return ids.T.ravel()[:count]
