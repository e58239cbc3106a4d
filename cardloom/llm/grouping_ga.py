"""A grouping genetic algorithm for bin packing, in which each gene is a whole bin.

Based on Falkenauer: A hybrid grouping genetic algorithm for bin packing, 1996. A *packing* maps
each item to its bin index; bins are numbered consecutively from 0.
"""

from bisect import bisect_left, insort

import numpy as np

POPULATION_SIZE = 4
INJECTED_BINS = 4
MUTATED_BINS = 3

_UNPLACED = -1


class Island:
    """Evolves a population of packings. `lengths` must be descending and at most `capacity`."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self.lengths = lengths.astype(np.int64)
        self.capacity = capacity
        self.rng = rng
        volume_bound = -(-self.lengths.sum() // capacity)
        self.fewest_bins = max(
            volume_bound, np.count_nonzero(2 * self.lengths > capacity)
        )

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the bin count and the negated sum of squared bin loads; lower is better.

        Uneven loads break ties because a nearly empty bin is easier to eliminate.
        """
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def founders(self) -> list[np.ndarray]:
        """Return the initial population: a best-fit decreasing and an exact-fill packing.

        Elitism guarantees that the final result is no worse than best-fit decreasing.
        """
        return [
            self.best_fit(np.full(len(self.lengths), _UNPLACED)),
            self._fill_bin_by_bin(),
        ]

    def evolve(
        self, population: list[np.ndarray], generations: int
    ) -> list[np.ndarray]:
        """Add one child per generation and return the fittest packings, lowest cost first."""
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(generations):
            costs = sorted(by_cost)[:POPULATION_SIZE]
            by_cost = {cost: by_cost[cost] for cost in costs}
            if costs[0][0] == self.fewest_bins:
                break
            first, second, donor = self.rng.integers(len(costs), size=3)
            child = self.cross(
                by_cost[costs[min(first, second)]], by_cost[costs[donor]]
            )
            by_cost[self.cost(child)] = child
        return [by_cost[cost] for cost in sorted(by_cost)[:POPULATION_SIZE]]

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child packing by crossover and mutation.

        Crossover injects well-filled donor bins, favoring items that the recipient packs loosely,
        and removes recipient bins that contain an injected item. Mutation also removes a few
        underfilled bins. Displaced items are reinserted with best-fit decreasing.
        """
        recipient_loads = self._fills(recipient)
        donor_loads = self._fills(donor)
        slack = self.capacity - recipient_loads
        is_well_filled = donor_loads >= np.median(donor_loads)
        injected = self._draw(
            np.bincount(donor, slack[recipient]) * is_well_filled, INJECTED_BINS
        )
        is_injected = injected[donor]
        removed = self._draw(slack**2, MUTATED_BINS)
        removed[recipient[is_injected]] = True

        child = np.where(removed[recipient], _UNPLACED, recipient)
        child[is_injected] = len(recipient_loads) + donor[is_injected]
        return self.best_fit(child)

    def best_fit(self, partial_packing: np.ndarray) -> np.ndarray:
        """Assign each unplaced item, longest first, to the fullest bin that can hold it."""
        loads = self._fills(partial_packing)
        renumbered = np.append(np.cumsum(loads > 0) - 1, _UNPLACED)
        packing = renumbered[partial_packing]
        bin_slack = self.capacity - loads[loads > 0]
        open_bin_ids = np.flatnonzero(bin_slack)
        num_bins = len(bin_slack)
        open_bins = sorted(zip(bin_slack[open_bin_ids].tolist(), open_bin_ids.tolist()))
        unplaced = np.flatnonzero(packing == _UNPLACED)
        for item, length in zip(unplaced.tolist(), self.lengths[unplaced].tolist()):
            if (index := bisect_left(open_bins, (length, 0))) < len(open_bins):
                slack, bin_id = open_bins.pop(index)
            else:
                slack = self.capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            packing[item] = bin_id
            if slack > length:
                insort(open_bins, (slack - length, bin_id))
        return packing

    def _fill_bin_by_bin(self) -> np.ndarray:
        """Fill each bin with the longest items that fit, ending on an exact-fit pair if any."""
        remaining = np.bincount(self.lengths, minlength=self.capacity + 1)
        run_ends = np.cumsum(remaining[::-1])[::-1]
        packing = np.empty(len(self.lengths), np.int64)
        bin_id = 0
        slack = self.capacity
        for _ in self.lengths:
            if not remaining[: slack + 1].any():
                bin_id, slack = bin_id + 1, self.capacity
            is_available = remaining[: slack + 1] > 0
            length = slack - is_available[::-1].argmax()
            if length < slack < self.capacity:
                pair_lengths = np.flatnonzero(is_available & is_available[::-1])
                # Prefer two medium-length items to save the short ones, which can complete any bin.
                if len(pair_lengths):
                    length = pair_lengths[self.rng.binomial(len(pair_lengths) - 1, 0.5)]
            packing[run_ends[length] - remaining[length]] = bin_id
            remaining[length] -= 1
            slack -= length
        return packing

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing - _UNPLACED, self.lengths)[1:].astype(np.int64)

    def _draw(self, weights: np.ndarray, max_count: int) -> np.ndarray:
        """Return a mask selecting a weighted random sample of up to `max_count` entries."""
        priorities = weights / self.rng.exponential(size=len(weights))
        count = min(len(weights), self.rng.integers(1, max_count + 1))
        return (priorities >= np.partition(priorities, -count)[-count]) & (weights > 0)
