"""PartEnum signature generation: any two sets that meet a Jaccard threshold share a signature.

Set sizes are grouped into bands, within which the threshold bounds the symmetric difference by some
`k`. The feature space is hashed into more than `k / 2` partitions of three cells each. Two similar
sets then differ by at most one feature in some partition, so they match on two of its cells. A
signature is a hash of a set's features in one of the enumerated cell pairs (Arasu, Ganti and
Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

This implementation uses 20% more partitions than required. Each set can then drop its sparsest
signatures, which tend to collide with unrelated sets, without introducing false negatives. The
guarantee holds at any threshold, but below about 0.7, signatures cover so few features that false
positive candidates become common.
"""

import math
from fractions import Fraction

import numpy as np

from tillhouse.llm.batches import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
)
from tillhouse.llm.shingles import ShingleSets, max_difference

_CELLS_PER_PART = 3


def signatures(sets: ShingleSets, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of set indices and 64-bit signatures, omitting empty sets."""
    set_indices, upper_bounds, max_diffs = _assign_size_bands(sets.sizes, threshold)
    sizes = sets.sizes[set_indices]
    n_parts = (max_difference(2 * upper_bounds, threshold) + 1) * 3 // 5 + 2
    cell_offsets = lengths_to_offsets(_CELLS_PER_PART * n_parts)

    features = sets.hashes[concat_ranges(sets.offsets[set_indices], sizes)]
    scaled_hashes = (features >> 33).view(np.int64) * np.repeat(
        _CELLS_PER_PART * n_parts, sizes
    )
    cells = np.repeat(cell_offsets[:-1], sizes) + (scaled_hashes >> 31)
    hash_sums = np.zeros(cell_offsets[-1], np.uint64)
    np.add.at(hash_sums, cells, features)
    hash_sums = _leave_one_out_sums(hash_sums)
    feature_counts = _leave_one_out_sums(np.bincount(cells, minlength=cell_offsets[-1]))

    # The first differing feature in a partition changes two of its signatures, and a second can
    # change the third. Keeping one more signature than can change, in an order consistent across
    # sets, guarantees that similar sets share at least one.
    n_selected = max_diffs + np.minimum(max_diffs, n_parts) + 1
    entry_indices = parent_indices(cell_offsets)
    order = np.argsort(
        entry_indices * (feature_counts.max(initial=0) + 1) - feature_counts,
        kind="stable",
    )
    selected = order[concat_ranges(cell_offsets[:-1], n_selected)]
    entry_indices = entry_indices[selected]
    slot_keys = (
        upper_bounds[entry_indices] << 32 | (selected - cell_offsets[entry_indices])
    ).view(np.uint64)
    return set_indices[entry_indices], mix64(
        hash_sums[selected] + mix64(slot_keys)
    ).view(np.int64)


def _assign_size_bands(
    sizes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the set index, band upper bound and set-specific `k` for each (set, band) entry.

    Two sets are matched in the larger set's band, which is the smaller set's band or the next one.
    """
    band_edges = [0]
    while len(band_edges) < 2 or band_edges[-2] < sizes.max(initial=0):
        band_edges.append(math.floor((band_edges[-1] + 1) / threshold))
    nonempty = np.flatnonzero(sizes)
    max_match_sizes = sizes * threshold.denominator // threshold.numerator
    own_bands, max_bands = np.searchsorted(
        band_edges, [sizes[nonempty], max_match_sizes[nonempty]]
    )
    set_indices = np.concatenate([nonempty, nonempty[max_bands > own_bands]])
    upper_bounds = np.array(band_edges)[
        np.concatenate([own_bands, max_bands[max_bands > own_bands]])
    ]
    capped_match_sizes = np.minimum(max_match_sizes[set_indices], upper_bounds)
    return (
        set_indices,
        upper_bounds,
        max_difference(sizes[set_indices] + capped_match_sizes, threshold),
    )


def _leave_one_out_sums(cell_values: np.ndarray) -> np.ndarray:
    """For each cell, return the sum of the other cells in its partition."""
    parts = cell_values.reshape(-1, _CELLS_PER_PART)
    return (parts.sum(axis=1, keepdims=True) - parts).ravel()
