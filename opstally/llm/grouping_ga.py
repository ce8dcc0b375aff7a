"""A single island of an island-model grouping genetic algorithm for bin packing (Falkenauer, 1996).

Each gene is an entire bin. A packing is an array that maps each item to its bin id, with ids
numbered consecutively from 0.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np

from opstally.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_INJECTED_BINS = 6
_MAX_DISSOLVED_BINS = 4
_SEED_NOISE = 0.02


class Island:
    """Evolves packings of items with the given ``lengths`` into bins of size ``capacity``."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: Sequence[int]):
        self._lengths = np.asarray(lengths, np.int64)
        self._capacity = capacity
        self._random = np.random.default_rng(seed)

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, then increasingly noisy item orders."""
        empty_packing = np.full(len(self._lengths), -1)
        noise = (
            self._random.normal(size=(count, len(empty_packing)))
            * _SEED_NOISE
            * self._capacity
        )
        return [
            self._best_fit(
                empty_packing,
                np.argsort(scale * item_noise - self._lengths, kind="stable"),
            )
            for scale, item_noise in enumerate(noise)
        ]

    def evolve(
        self, packings: Sequence[np.ndarray], population_size: int, num_offspring: int
    ) -> list[np.ndarray]:
        """Breed ``num_offspring`` children and return the top ``population_size`` packings, best first."""
        # Deduplicate by cost so that copies of one good packing cannot take over the population.
        population = {self.cost(packing): packing for packing in packings}
        for _ in range(num_offspring):
            ranking = sorted(population)[:population_size]
            population = {cost: population[cost] for cost in ranking}
            rank_a, rank_b, donor_rank = self._random.integers(len(ranking), size=3)
            child = self.crossover(
                population[ranking[min(rank_a, rank_b)]],
                population[ranking[donor_rank]],
            )
            population[self.cost(child)] = child
        return [population[cost] for cost in sorted(population)[:population_size]]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the bin count and the negated sum of squared bin loads; lower is better.

        The second term favors uneven loads, which are closer to freeing a bin.
        """
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def crossover(self, host: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled bins from ``donor`` into ``host`` and repair the result.

        Host bins that contain a duplicate of an injected item are dissolved, as are a few bins with
        spare capacity as a mutation. Their remaining items are reinserted by best fit.
        """
        host_loads = self._fills(host)
        donor_loads = self._fills(donor)
        # Favor donor bins whose items are in less full bins in the host.
        gains = np.maximum(donor_loads[donor] - host_loads[host], 0)
        injected = self._draw_bins(np.bincount(donor, gains), _MAX_INJECTED_BINS)[donor]
        dissolved = self._draw_bins(
            np.sqrt(self._capacity - host_loads), _MAX_DISSOLVED_BINS
        )
        dissolved[host[injected]] = True

        child = np.where(
            injected, donor + len(host_loads), np.where(dissolved[host], -1, host)
        )
        unassigned = self._trade_up(child)
        longest_first = np.argsort(-self._lengths[unassigned], kind="stable")
        return self._best_fit(child, unassigned[longest_first])

    def _draw_bins(self, weights: np.ndarray, max_bins: int) -> np.ndarray:
        """Return a mask of up to ``max_bins`` bins, sampled in proportion to their weights."""
        selected = np.zeros(len(weights), bool)
        cum_weights = np.cumsum(weights)
        if cum_weights[-1] > 0:
            draws = (
                self._random.random(self._random.integers(1, max_bins + 1))
                * cum_weights[-1]
            )
            selected[np.searchsorted(cum_weights[:-1], draws, side="right")] = True
        return selected

    def _trade_up(self, packing: np.ndarray) -> np.ndarray:
        """Swap each unassigned item with a shorter assigned one if that fills a bin better.

        Modifies ``packing`` in place and returns the items left unassigned.
        """
        free_space = np.append(self._capacity - self._fills(packing), 0)
        candidates = np.flatnonzero(free_space[packing] > 0)
        bins = packing[candidates]
        for item in np.flatnonzero(packing < 0):
            load_delta = self._lengths[item] - self._lengths[candidates]
            feasible = np.flatnonzero(
                (load_delta > 0) & (load_delta <= free_space[bins])
            )
            if feasible.size:
                best = feasible[
                    np.argmin(free_space[bins[feasible]] - load_delta[feasible])
                ]
                packing[item], packing[candidates[best]] = bins[best], -1
                free_space[bins[best]] -= load_delta[best]
                candidates[best] = item
        return np.flatnonzero(packing < 0)

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each of ``items`` in order to the fullest bin it fits in, or to a new bin."""
        loads = self._fills(packing)
        open_bin_ids = np.flatnonzero((loads > 0) & (loads < self._capacity))
        # Each sorted entry packs a bin's free space into the high bits and its id into the low bits.
        open_bins = np.sort(
            (self._capacity - loads[open_bin_ids]) << 32 | open_bin_ids
        ).tolist()
        next_bin, assignments = len(loads), []
        for shifted_length in (self._lengths[items] << 32).tolist():
            idx = bisect_left(open_bins, shifted_length)
            if idx < len(open_bins):
                entry = open_bins.pop(idx) - shifted_length
            else:
                entry = (self._capacity << 32 | next_bin) - shifted_length
                next_bin += 1
            assignments.append(entry & 0xFFFFFFFF)
            if entry >> 32:
                insort(open_bins, entry)
        packing = packing.copy()
        packing[items] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self._lengths)[1:].astype(np.int64)
