"""Bin packing within one task: best fit decreasing, improved by swap-based local search.

The search maximizes the sum of squared bin loads. Any swap that moves weight into the fuller of two
bins increases that sum, concentrating free space in fewer bins until one is empty. If a sweep
empties no bin, the underfull bins and an equal number of full bins are repacked in random order to
escape the local optimum.
"""

import random
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations

Bin = list[int]


def _best_fit(items: Iterable[int], lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item to the bin with the least free space that still fits it."""
    bins: list[Bin] = []
    bins_by_free_space: dict[int, list[Bin]] = defaultdict(list)
    free_space_mask = (
        0  # Bit n is set while some bin has exactly n units of free space.
    )
    for item in items:
        if fit_mask := free_space_mask >> lengths[item]:
            free_space = lengths[item] + (fit_mask & -fit_mask).bit_length() - 1
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(item)
        bins_by_free_space[free_space - lengths[item]].append(target_bin)
        free_space_mask |= 1 << (free_space - lengths[item])
    return bins


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    longest_first = sorted(range(len(lengths)), key=lambda item: -lengths[item])
    return _best_fit(longest_first, lengths, capacity)


class _LocalSearchSweep:
    """One pass over the underfull bins, fullest first, filling each by swapping with later bins.

    Swap candidates (single items or pairs) from the later bins are indexed by weight, so the best
    swap for a bin is found without scanning the other bins.
    """

    def __init__(self, bins: list[Bin], lengths: Sequence[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        underfull = (items for items in bins if self._weight(items) < capacity)
        self.bins = sorted(underfull, key=self._weight, reverse=True)
        self.offers: dict[int, dict[int, tuple[int, ...]]] = defaultdict(dict)
        self.offered_weights = (
            0  # Bit n is set while some bin has a swap candidate of weight n.
        )
        for donor in range(len(self.bins)):
            self._offer(donor)

    def _weight(self, items: Sequence[int]) -> int:
        return sum(self.lengths[item] for item in items)

    def _lots(self, items: Bin) -> dict[int, tuple[int, ...]]:
        """Return the bin's swap candidates: one item or pair per distinct weight."""
        items_by_length = defaultdict(list)
        for item in items:
            items_by_length[self.lengths[item]].append(item)
        representatives = [
            item for group in items_by_length.values() for item in group[:2]
        ]
        pairs = {
            self.lengths[a] + self.lengths[b]: (a, b)
            for a, b in combinations(representatives, 2)
        }
        return pairs | {self.lengths[item]: (item,) for item in representatives}

    def _offer(self, donor: int) -> None:
        for weight, candidate in self._lots(self.bins[donor]).items():
            self.offers[weight][donor] = candidate
            self.offered_weights |= 1 << weight

    def _withdraw(self, donor: int) -> None:
        for weight in self._lots(self.bins[donor]):
            del self.offers[weight][donor]
            if not self.offers[weight]:
                self.offered_weights ^= 1 << weight

    def _exchanges(self, items: Bin) -> Iterator[tuple[int, int, tuple[int, ...]]]:
        """Yield (best gain, incoming weight, outgoing items) per candidate, including an empty one."""
        fit_mask = (1 << (self.capacity - self._weight(items))) - 1
        for weight, outgoing in [(0, ()), *self._lots(items).items()]:
            if gain := ((self.offered_weights >> (weight + 1)) & fit_mask).bit_length():
                yield gain, weight + gain, outgoing

    def run(self) -> None:
        """Run the sweep, modifying the bins in place."""
        for receiver, items in enumerate(self.bins):
            self._withdraw(receiver)
            while items and (best_swap := max(self._exchanges(items), default=None)):
                gain, weight, outgoing = best_swap
                donor, incoming = next(reversed(self.offers[weight].items()))
                if self._weight(items) + gain <= self._weight(self.bins[donor]):
                    break
                self._withdraw(donor)
                items[:] = [
                    *(item for item in items if item not in outgoing),
                    *incoming,
                ]
                self.bins[donor][:] = [
                    *(x for x in self.bins[donor] if x not in incoming),
                    *outgoing,
                ]
                self._offer(donor)


def improve_packing(
    bins: list[Bin], lengths: Sequence[int], capacity: int, max_sweeps: int
) -> list[Bin]:
    """Return the best packing found, stopping early if the bin count reaches its lower bound."""

    def bin_load(items: Bin) -> int:
        return sum(lengths[item] for item in items)

    best_bins = bins
    best_score = sum(bin_load(items) ** 2 for items in bins)
    lower_bound = -(-sum(lengths) // capacity)
    rng = random.Random(0)
    for _ in range(max_sweeps):
        if len(best_bins) == lower_bound:
            break
        working_bins = [list(items) for items in bins]
        _LocalSearchSweep(working_bins, lengths, capacity).run()
        bins = [items for items in working_bins if items]
        score = sum(bin_load(items) ** 2 for items in bins)
        if score > best_score and len(bins) <= len(best_bins):
            best_bins, best_score = bins, score
        if len(bins) == len(working_bins):
            bins = sorted(
                bins, key=lambda items: (bin_load(items) == capacity, rng.random())
            )
            num_repack_bins = 2 * sum(bin_load(items) < capacity for items in bins)
            repack_items = [item for items in bins[:num_repack_bins] for item in items]
            rng.shuffle(repack_items)
            bins[:num_repack_bins] = _best_fit(repack_items, lengths, capacity)
    return best_bins
