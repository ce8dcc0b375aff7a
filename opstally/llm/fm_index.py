"""A bidirectional FM-index over word ids (Lam et al., 2009), built and searched within a task.

The index consists of the Burrows-Wheeler transforms of a text and of its reverse. A phrase maps to
an interval in each, whose width is the phrase's count. Extending the phrase by one word performs a
backward search step in one transform and narrows the interval in the other, so the next word can be
added on either side. Extension is vectorized over all phrases of the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from opstally.llm.batches import lengths_to_offsets, concat_ranges
from opstally.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

SEPARATOR = 0


class Phrases(NamedTuple):
    """Equal-length phrases, each with a row of ``words``, a count and its two interval starts."""

    words: np.ndarray
    counts: np.ndarray
    forward: np.ndarray
    reverse: np.ndarray


class _BurrowsWheelerTransform:
    """The last column of a text's sorted rotations, and its last-to-first (LF) mapping.

    Rotations are sorted by their first ``depth`` words only, since searches never go deeper.
    """

    def __init__(self, text: np.ndarray, depth: int):
        rotations = _stable_argsort(*[np.roll(text, -shift) for shift in range(depth)])
        self.last = text[rotations - 1]
        self.to_first = np.empty(len(text), np.int32)
        self.to_first[_stable_argsort(self.last)] = np.arange(len(text))

    def extend(
        self, starts: np.ndarray, counts: np.ndarray, opposite_starts: np.ndarray
    ) -> tuple:
        """Split each interval into subintervals by preceding word.

        Returns each subinterval's parent interval, word, count, start in this transform and start
        in the opposite transform, where the subintervals are ordered by word.
        """
        rows = concat_ranges(starts, counts).astype(np.int32)
        row_parents = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        rows = rows[_stable_argsort(row_parents, self.last[rows])]
        run_starts = np.flatnonzero(
            np.diff(row_parents, prepend=-1) | np.diff(self.last[rows], prepend=-1)
        )
        parent = row_parents[run_starts]
        first_rows = rows[run_starts]
        offsets_in_parent = run_starts - lengths_to_offsets(counts)[parent]
        sizes = np.diff(run_starts, append=len(rows))
        word = self.last[first_rows]
        columns = (
            parent,
            word,
            sizes,
            self.to_first[first_rows],
            opposite_starts[parent] + offsets_in_parent,
        )
        return tuple(column[word != SEPARATOR].astype(np.int32) for column in columns)


class BidirectionalIndex:
    """Index of the phrases of up to ``depth`` words in a text of positive ids and separators.

    The text must end with a separator. Phrases never contain a separator.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self._size, self._depth = len(text), depth
        self._forward = _BurrowsWheelerTransform(text, depth)
        self._reverse = _BurrowsWheelerTransform(text[::-1], depth)

    def empty_phrase(self) -> Phrases:
        start = np.zeros(1, np.int64)
        return Phrases(np.empty((1, 0), np.int32), np.array([self._size]), start, start)

    def left_extensions(self, phrases: Phrases) -> Phrases:
        """Return every phrase in the text that extends one of ``phrases`` by a word on the left."""
        parent, word, counts, forward, reverse = self._forward.extend(
            phrases.forward, phrases.counts, phrases.reverse
        )
        return Phrases(
            np.column_stack([word, phrases.words[parent]]), counts, forward, reverse
        )

    def right_extensions(self, phrases: Phrases) -> Phrases:
        """Return every phrase in the text that extends one of ``phrases`` by a word on the right."""
        parent, word, counts, reverse, forward = self._reverse.extend(
            phrases.reverse, phrases.counts, phrases.forward
        )
        return Phrases(
            np.column_stack([phrases.words[parent], word]), counts, forward, reverse
        )

    def phrases(self) -> Iterator[Phrases]:
        """Yield the distinct phrases of each length, extending alternately left and right."""
        current = self.empty_phrase()
        for length in range(self._depth):
            current = (
                self.right_extensions(current)
                if length % 2
                else self.left_extensions(current)
            )
            yield current


def _stable_argsort(*keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows by multiple keys.

    Sorting each key packed with its position is faster than ``lexsort``.
    """
    order = positions = np.arange(len(keys[0]), dtype=np.int32)
    for key in reversed(keys):
        order = order[
            np.sort(key[order].astype(np.int64) << 32 | positions).astype(np.int32)
        ]
    return order
