"""Bin packing by bin completion (Korf, 2002), implemented as an anytime branch-and-bound search.

Best-fit decreasing gives the initial incumbent. The search then fills one bin at a time, starting with the largest
remaining item and branching over its undominated completions. A branch is pruned once it wastes more space than a
packing with fewer bins allows. Items of equal size are interchangeable, so the search works on a histogram of sizes.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

Bin = list[int]


def pack_bins(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Return the best packing found in ``max_steps``: optimal if the search completes, never worse than best fit."""
    if not all(0 < size <= capacity for size in sizes):
        raise ValueError(f"sizes must lie between 1 and {capacity}")
    return _BinCompletionSearch(sizes, capacity, max_steps).run()


def consolidate_free_space(bins: list[Bin], capacity: int, max_steps: int) -> list[Bin]:
    """Try to repack the items so that the free space is in a single bin, without increasing the bin count.

    The free space is packed as a dummy item and then removed. Fragmented across many bins, it would be unusable later.
    """
    sizes = [size for bin_items in bins for size in bin_items]
    free_space = min(len(bins) * capacity - sum(sizes), capacity - 1)
    if free_space and all(sum(bin_items) + free_space > capacity for bin_items in bins):
        repacked = pack_bins([*sizes, free_space], capacity, max_steps)
        next(bin_items for bin_items in repacked if free_space in bin_items).remove(
            free_space
        )
        return min([bin_items for bin_items in repacked if bin_items], bins, key=len)
    return bins


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins = []
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    for size in sorted(sizes, reverse=True):
        index = bisect_left(free_spaces, size)
        if index < len(free_spaces):
            free_space = free_spaces.pop(index)
            target_bin = bins_by_free_space[free_space].pop()
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        if free_space > size:
            insort(free_spaces, free_space - size)
            bins_by_free_space[free_space - size].append(target_bin)
    return bins


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, treating unfillable space beside items over half capacity as waste."""
    sorted_sizes = sorted(sizes)
    waste = fitting_total = small_index = 0
    for size in reversed(sorted_sizes):
        if 2 * size <= capacity:
            break
        free_space = capacity - size
        while sorted_sizes[small_index] <= free_space:
            fitting_total += sorted_sizes[small_index]
            small_index += 1
        waste += max(0, free_space - fitting_total)
        fitting_total = max(0, fitting_total - free_space)
    num_large_items = sum(2 * size > capacity for size in sizes)
    return max(num_large_items, -(-(sum(sizes) + waste) // capacity))


class _StepLimitExceeded(Exception):
    pass


class _BinCompletionSearch:
    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self.sizes = sizes
        self.capacity = capacity
        self.steps_left = max_steps
        self.total = sum(sizes)
        self.incumbent = best_fit_decreasing(sizes, capacity)
        self.counts = Counter(sizes)
        # Bit s of ``present`` and bit capacity - s of ``mirrored`` are set while an item of size s remains.
        self.present = sum(1 << size for size in self.counts)
        self.mirrored = sum(1 << capacity - size for size in self.counts)

    def run(self) -> list[Bin]:
        """Run an iterative depth-first search. Each branch is a generator that reserves its current bin's items."""
        lower_bound = bin_count_lower_bound(self.sizes, self.capacity)
        branches, bins = [self._completions(0)], []
        try:
            while branches and len(self.incumbent) > lower_bound:
                del bins[len(branches) - 1 :]
                bin_items, waste = next(branches[-1], (None, 0))
                if bin_items is None:
                    branches.pop()
                    continue
                bins.append(bin_items)
                if self.present:
                    branches.append(self._completions(waste))
                elif len(bins) < len(self.incumbent):
                    self.incumbent = bins.copy()
        except _StepLimitExceeded:
            remaining = Counter(self.sizes) - Counter(
                size for bin_items in bins for size in bin_items
            )
            return min(
                self.incumbent,
                bins + best_fit_decreasing(remaining.elements(), self.capacity),
                key=len,
            )
        return self.incumbent

    def _completions(self, prior_waste: int) -> Iterator[tuple[Bin, int]]:
        """Yield undominated bins holding the largest item, with cumulative waste: fullest first, then fewest items."""
        largest = self.present.bit_length() - 1
        free_space = self.capacity - largest
        self._change(largest, -1)
        for waste in range(free_space + 1):
            self._spend_step()
            if (
                prior_waste + waste
                > (len(self.incumbent) - 1) * self.capacity - self.total
            ):
                break
            for completion in self._fillings(free_space - waste):
                if not self._is_dominated(completion, waste):
                    yield [largest, *completion], prior_waste + waste
        self._change(largest, 1)

    def _fillings(self, total: int) -> Iterator[Bin]:
        candidate_mask = self.present & (2 << total) - 1
        if total == 0:
            yield []
        elif candidate_mask:
            largest = candidate_mask.bit_length() - 1
            smallest = (candidate_mask & -candidate_mask).bit_length() - 1
            for num_items in range(
                -(-total // largest), min(total // smallest, len(self.sizes)) + 1
            ):
                yield from self._exact(total, num_items, largest)

    def _exact(self, total: int, num_items: int, max_size: int) -> Iterator[Bin]:
        """Yield every combination of ``num_items`` items, each at most ``max_size``, that sums to ``total``.

        A combination's items are removed from the histogram while it is yielded. The most balanced combination comes
        first, which saves the small items for the bins that need them.
        """
        self._spend_step()
        min_size = -(-total // num_items)
        candidate_mask = self.present & (2 << min(max_size, total - num_items + 1)) - 1
        if num_items == 2:
            candidate_mask &= self.mirrored >> self.capacity - total
        candidate_mask >>= min_size
        while candidate_mask:
            size = min_size + (candidate_mask & -candidate_mask).bit_length() - 1
            candidate_mask &= candidate_mask - 1
            self._spend_step()
            for copies in range(
                min(self.counts[size], num_items),
                max(total - num_items * (size - 1), 1) - 1,
                -1,
            ):
                remaining_total = total - copies * size
                remaining_items = num_items - copies
                if remaining_total < remaining_items:
                    continue
                self._change(size, -copies)
                for smaller in (
                    self._exact(remaining_total, remaining_items, size - 1)
                    if remaining_items
                    else [[]]
                ):
                    yield [size] * copies + smaller
                self._change(size, copies)

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Check whether one remaining item can replace a possibly empty subset of ``completion`` at no extra waste."""
        single_item_sums = multi_item_sums = 0
        for size in completion:
            multi_item_sums |= (single_item_sums | multi_item_sums) << size
            single_item_sums |= 1 << size
        sums = 1 | single_item_sums | multi_item_sums
        return bool(multi_item_sums & self.present) or any(
            sums << gain & self.present for gain in range(1, waste + 1)
        )

    def _change(self, size: int, by: int) -> None:
        previous_count = self.counts[size]
        self.counts[size] = previous_count + by
        if previous_count == 0 or previous_count + by == 0:
            self.present ^= 1 << size
            self.mirrored ^= 1 << self.capacity - size

    def _spend_step(self) -> None:
        self.steps_left -= 1
        if self.steps_left < 0:
            raise _StepLimitExceeded
