"""Bin packing within a single task, using the bin completion algorithm.

Best-fit decreasing gives the initial incumbent. A depth-first search then fills one bin at a time,
starting with the largest remaining item and branching over undominated completions. A branch is
pruned once its unavoidable waste rules out beating the incumbent (Korf, "A New Algorithm for Optimal
Bin Packing", 2002). Items of equal size are interchangeable, so the search uses counts by size.
"""

from bisect import bisect_left
from collections import deque
from collections.abc import Iterator
from itertools import chain

import numpy as np

Bin = tuple[int, ...]

# Approximate cost of skipping a completion, relative to trying one.
_SKIP_COST = 1 / 16
# Number of recent bins whose completion iterators are cached. Others are rebuilt on backtracking.
_MAX_OPEN_BINS = 256


def assign_bins(
    sizes: np.ndarray, capacity: int, spare_fillings: int = 2_000
) -> np.ndarray:
    """Assign a bin id to each item of size 1 to `capacity`, using as few bins as the search finds.

    The search runs with two completion orderings, which suit different size distributions. Each run
    has a budget of one completion per best-fit bin plus `spare_fillings`. If it finishes within
    budget, the packing is optimal. Otherwise it is still complete and no worse than best fit.
    """
    counts = np.bincount(sizes, minlength=capacity + 1)
    bins = best_fit_decreasing(counts)
    budget = len(bins) + spare_fillings
    for defer_small in (False, True):
        bins = _search(counts, bins, budget, defer_small)
    slot_sizes = np.fromiter(chain.from_iterable(bins), np.int64)
    slot_bins = np.repeat(np.arange(len(bins)), [len(items) for items in bins])
    bin_ids = np.empty(len(sizes), np.int64)
    bin_ids[np.argsort(sizes, kind="stable")] = slot_bins[
        np.argsort(slot_sizes, kind="stable")
    ]
    return bin_ids


def best_fit_decreasing(counts: np.ndarray) -> list[Bin]:
    """Place each item, largest first, in the fullest bin with enough remaining capacity."""
    capacity = len(counts) - 1
    bins_by_residual: list[list[Bin]] = [[] for _ in counts]
    residual_mask = 0
    for size in np.repeat(np.arange(capacity + 1), counts)[::-1].tolist():
        residual, items = capacity, ()
        if feasible_mask := residual_mask >> size:
            residual = size + (feasible_mask & -feasible_mask).bit_length() - 1
            items = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        bins_by_residual[residual - size].append((*items, size))
        residual_mask |= 1 << (residual - size)
    return list(chain.from_iterable(bins_by_residual))


def bin_count_lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the bin count from the total item size plus unavoidable waste.

    Waste is the capacity left by large items that the small items can't fill.
    """
    capacity = len(counts) - 1
    sizes = np.arange(len(counts))
    small = slice((capacity + 1) // 2)
    waste = (sizes[small] * (counts[::-1][small] - counts[small])).cumsum().max()
    return -(-int(counts.dot(sizes) + waste) // capacity)


def _search(
    counts: np.ndarray, incumbent: list[Bin], budget: float, defer_small: bool
) -> list[Bin]:
    counts, capacity, lower_bound = (
        counts.copy(),
        len(counts) - 1,
        bin_count_lower_bound(counts),
    )
    remaining_size = int(counts @ np.arange(capacity + 1))
    # Stack of (chosen bin, number of completions tried). The search is too deep for recursion.
    path: list[tuple[Bin, int]] = []
    open_iterators: deque[Iterator] = deque(maxlen=_MAX_OPEN_BINS)
    n_tried, completions = 0, None
    while len(incumbent) > lower_bound:
        chosen = None
        if remaining_size == 0:
            incumbent = [items for items, _ in path]
            # The cached iterators allow too much waste to improve on the new incumbent.
            open_iterators.clear()
        elif completions:
            budget -= n_tried * _SKIP_COST
        elif len(path) + bin_count_lower_bound(counts) < len(incumbent):
            max_waste = (len(incumbent) - 1 - len(path)) * capacity - remaining_size
            completions = enumerate(
                _iter_completions(counts, max_waste, defer_small), start=1
            )
        for position, (items, dominated) in completions or ():
            is_next = position > n_tried and not dominated
            budget -= 1 if is_next else _SKIP_COST
            if is_next or budget < 0:
                chosen = items, position
                break
        if budget < 0:
            break
        if chosen:
            for size in chosen[0]:
                counts[size] -= 1
                remaining_size -= size
            path.append(chosen)
            open_iterators.append(completions)
            n_tried, completions = 0, None
        elif path:
            items, n_tried = path.pop()
            completions = open_iterators.pop() if open_iterators else None
            for size in items:
                counts[size] += 1
                remaining_size += size
        else:
            break
    return incumbent


def _iter_completions(
    counts: np.ndarray, max_waste: int, defer_small: bool
) -> Iterator[tuple[Bin, bool]]:
    """Yield (bin, is_dominated) for each candidate bin containing the largest item, fullest first.

    Ties favour the largest second item. With `defer_small` they favour the largest last item
    instead, which leaves small items for later bins.
    """
    largest = int(counts.nonzero()[0][-1])
    residual = len(counts) - 1 - largest
    stock = counts[: residual + 1].copy()
    if largest <= residual:
        stock[largest] -= 1
    if stock[residual]:
        # A single item that fits exactly dominates every other completion.
        yield (largest, residual), False
        return

    available_sizes = stock.nonzero()[0][:: -1 if defer_small else 1]
    sizes = available_sizes.tolist()
    max_counts = np.minimum(
        stock[available_sizes], residual // available_sizes
    ).tolist()
    stocked = int.from_bytes(
        np.packbits(stock > 0, bitorder="little").tobytes(), "little"
    )
    # Subset-sum bitsets: bit t of reachable[i] is set if items of the first i sizes can sum to t.
    reachable = [1]
    sums = 1
    capacity_mask = (2 << residual) - 1
    for size, available in zip(sizes, max_counts):
        while (
            available and (next_sums := (sums | sums << size) & capacity_mask) != sums
        ):
            sums, available = next_sums, available - 1
        reachable.append(sums)

    def iter_subsets_with_sum(total: int, n_sizes: int) -> Iterator[Bin]:
        if total == 0:
            yield ()
            return
        min_prefix_length = bisect_left(reachable, 1, key=(1 << total).__and__)
        candidates = range(min_prefix_length - 1, n_sizes)
        for index in candidates if defer_small else reversed(candidates):
            if sizes[index] > total:
                continue
            for count in range(min(max_counts[index], total // sizes[index]), 0, -1):
                remainder = total - count * sizes[index]
                if reachable[index] >> remainder & 1:
                    for subset in iter_subsets_with_sum(remainder, index):
                        yield (sizes[index],) * count + subset

    while sums and (waste := residual + 1 - sums.bit_length()) <= max_waste:
        for completion in iter_subsets_with_sum(residual - waste, len(sizes)):
            yield (largest, *completion), _is_dominated(
                completion, waste, stock, stocked
            )
        sums ^= 1 << (residual - waste)


def _is_dominated(filling: Bin, waste: int, stock: np.ndarray, stocked: int) -> bool:
    """Check whether an excluded item could be added or could replace items of no greater total size.

    Sets of sizes are stored as bitsets. `stock` holds the available item counts by size, and
    `stocked` is the bitset of sizes with a non-zero count.
    """
    excluded_sizes = stocked
    included_sizes = 0
    multi_item_sums = 0
    for size in filling:
        multi_item_sums |= (included_sizes | multi_item_sums) << size
        included_sizes |= 1 << size
    for size in set(filling):
        if filling.count(size) == stock[size]:
            excluded_sizes ^= 1 << size
    dominating_sizes = _dilate_bits((included_sizes | 1) << 1, waste) | _dilate_bits(
        multi_item_sums, waste + 1
    )
    return bool(excluded_sizes & dominating_sizes)


def _dilate_bits(bits: int, width: int) -> int:
    """Expand each set bit into a run of `width` set bits starting at its position."""
    run_length = 1
    while run_length < width:
        bits |= bits << min(run_length, width - run_length)
        run_length *= 2
    return bits if width else 0
