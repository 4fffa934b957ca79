"""Word shingle sets and exact Jaccard comparisons for the small batch within a single task."""

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.batches import (
    lengths_to_offsets,
    parent_indices,
    run_starts,
    mix64,
    split_words,
)

_MAX_SKETCH_WORDS = 256


class ShingleSets(NamedTuple):
    """Each text's distinct shingles as sorted 64-bit hashes."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def members(self, index: int) -> np.ndarray:
        return self.hashes[self.offsets[index] : self.offsets[index + 1]]


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash the `width`-word shingles of ASCII-lowercased texts. A shorter text is one shingle."""
    words = split_words(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
        words.codes
    ]
    text_idx = parent_indices(words.offsets)
    position = np.arange(len(word_hashes))
    remaining = words.offsets[1:][text_idx] - position
    shingles = word_hashes
    for shift in range(1, width):
        shingles = mix64(shingles) + np.roll(word_hashes, -shift) * (remaining > shift)
    is_valid = (remaining >= width) | (position == words.offsets[text_idx])
    shingles = mix64(shingles[is_valid])
    offsets = lengths_to_offsets(is_valid)[words.offsets]
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_distinct = run_starts(text_idx[is_valid], shingles)
    return ShingleSets(shingles[is_distinct], lengths_to_offsets(is_distinct)[offsets])


def max_difference(total_size: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the largest symmetric difference at which two sets meet the Jaccard threshold."""
    ratio = (1 - threshold) / (1 + threshold)
    return total_size * ratio.numerator // ratio.denominator


def merge_similar(
    sets: ShingleSets, groups: np.ndarray, sides: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Merge `groups` linked by similar pairs and return the smallest id in each set's component.

    Only sets on different `sides` are compared. Pairs already in the same component are skipped.
    """
    sizes, groups = sets.sizes, groups.copy()
    sketches = _parity_sketches(
        sets, int(max_difference(2 * sizes.max(initial=0), threshold))
    )
    for i in np.flatnonzero(sizes).tolist():
        others = np.flatnonzero((groups[:i] != groups[i]) & (sides[:i] != sides[i]))
        max_diff = max_difference(sizes[others] + sizes[i], threshold)
        hamming_dist = np.bitwise_count(sketches[others] ^ sketches[i]).sum(
            1, dtype=np.int64
        )
        margin = max_diff - np.maximum(hamming_dist, np.abs(sizes[others] - sizes[i]))
        candidates = np.flatnonzero(margin >= 0)
        while len(candidates):
            best = candidates[margin[candidates].argmax()]
            j = others[best]
            overlap = len(
                np.intersect1d(sets.members(i), sets.members(j), assume_unique=True)
            )
            if sizes[i] + sizes[j] - 2 * overlap <= max_diff[best]:
                min_group, max_group = sorted((groups[i], groups[j]))
                groups[groups == max_group] = min_group
            candidates = candidates[
                (candidates != best) & (groups[others[candidates]] != groups[i])
            ]
    return groups


def _parity_sketches(sets: ShingleSets, max_diff: int) -> np.ndarray:
    """Build a bit sketch for each set by flipping one bit per shingle.

    The Hamming distance between two sketches is a lower bound on their sets' symmetric difference.
    """
    n_words = min(2 + max_diff // 8, _MAX_SKETCH_WORDS)
    sketches = np.zeros(len(sets.sizes) * n_words, np.uint64)
    word_idx = parent_indices(sets.offsets) * n_words + (
        (sets.hashes >> 6) % n_words
    ).view(np.int64)
    np.bitwise_xor.at(sketches, word_idx, np.uint64(1) << (sets.hashes & 63))
    return sketches.reshape(-1, n_words)
