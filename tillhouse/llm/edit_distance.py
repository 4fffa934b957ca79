"""Threshold-bounded Levenshtein distance, implemented as column expressions."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bitwise_not,
    call_function,
    coalesce,
    contains,
    encode,
    exists,
    get,
    getbit,
    greatest,
    least,
    lit,
    log2,
    reverse,
    sequence,
    shiftright,
    split,
    struct,
    substr,
    transform,
    when,
)

from tillhouse.llm.columns import bind

# A band of 2 * 30 + 1 diagonals plus a carry bit fits in a signed long.
_MAX_THRESHOLD = 30
# UTF-32 is fixed-width, so substrings can be accessed by offset without scanning from the start.
_BYTES_PER_CHAR = 4
# Unrelated strings rarely share a four-character segment at a similar position.
_SEGMENT_BYTES = 4 * _BYTES_PER_CHAR
# The diagonal algorithm is cheaper when unmatched segments cover less than this fraction of a string.
_NEAR_MATCH_RATIO = 0.125


def banded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in characters, or null above `max_edits` or for null input."""
    if not 0 <= max_edits <= _MAX_THRESHOLD:
        raise ValueError(f"max_edits must be from 0 to {_MAX_THRESHOLD}.")

    def to_chars(text: Column) -> Column:
        return when(text != "", split(text, "")).otherwise(array())

    def compute_distance(stripped: Column) -> Column:
        edits = bind(
            transform(stripped, to_chars), lambda c: _scan_band(c[0], c[1], max_edits)
        )
        return when(_has_common_segment(stripped[0], stripped[1], max_edits), edits)

    distance = bind(_strip_common_affixes(left, right), compute_distance)
    return when(F.abs(F.length(left) - F.length(right)) <= max_edits, distance)


def wide_edit_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Like `banded_edit_distance`, but with a per-row threshold of any size.

    A cheap prefilter on the number of unmatched segments rejects most non-matching pairs.
    Spark's `levenshtein` is quadratic in the length even with a narrow band, so long strings with
    few differences use the diagonal algorithm instead. Both algorithms are exact.
    """

    def compute_distance(pair: Column) -> Column:
        stripped, limit = pair["cores"], pair["limit"]
        distance = call_function("levenshtein", stripped[0], stripped[1], limit)
        builtin_distance = bind(distance, lambda edits: when(edits >= 0, edits))

        def prefilter_and_compute(encoded: Column) -> Column:
            byte_lengths = F.length(encoded[0]), F.length(encoded[1])

            def choose_algorithm(n_unmatched: Column) -> Column:
                diff_bytes = n_unmatched * _SEGMENT_BYTES + F.abs(
                    byte_lengths[0] - byte_lengths[1]
                )
                is_near_match = diff_bytes < _NEAR_MATCH_RATIO * least(*byte_lengths)
                diagonal_distance = _diagonal_edit_distance(
                    encoded[0], encoded[1], limit
                )
                return when(
                    n_unmatched <= limit,
                    when(is_near_match, diagonal_distance).otherwise(builtin_distance),
                )

            return bind(
                _count_unmatched_segments(encoded[0], encoded[1], limit),
                choose_algorithm,
            )

        return bind(
            transform(stripped, lambda text: encode(text, "UTF-32")),
            prefilter_and_compute,
        )

    pair = struct(
        _strip_common_affixes(left, right).alias("cores"), max_edits.alias("limit")
    )
    return when(
        F.abs(F.length(left) - F.length(right)) <= max_edits,
        bind(pair, compute_distance),
    )


def _count_unmatched_segments(left: Column, right: Column, max_edits: Column) -> Column:
    """Count the disjoint segments of `left` not found in `right` within the allowed shift.

    Both inputs are UTF-32. Each unmatched segment costs at least one edit, so counting stops once
    the count exceeds `max_edits`.
    """
    length_diff = ((F.length(right) - F.length(left)) / _BYTES_PER_CHAR).cast("int")
    lookbehind, lookahead = (
        shiftright(max_edits + sign * length_diff, 1) * _BYTES_PER_CHAR
        for sign in (-1, 1)
    )
    starts = sequence(lit(1), greatest(F.length(left), lit(1)), lit(_SEGMENT_BYTES))

    def count_unmatched(window: Column) -> Column:
        def update_count(acc: Column, pos: Column) -> Column:
            # Substring search scans for the first byte, so skip the leading bytes (mostly zeros).
            segment = substr(
                left,
                pos + (_BYTES_PER_CHAR - 1),
                lit(_SEGMENT_BYTES - _BYTES_PER_CHAR + 1),
            )
            search_text = substr(right, greatest(pos - window[0], lit(1)), window[1])
            should_skip = (acc > max_edits) | contains(search_text, segment)
            return when(should_skip, acc).otherwise(acc + 1)

        return aggregate(starts, lit(0), update_count)

    return bind(
        array(lookbehind, lookbehind + _SEGMENT_BYTES + lookahead), count_unmatched
    )


def _diagonal_edit_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Return the edit distance d of two UTF-32 strings in O(d^2) steps, or null above `max_edits`.

    For each edit count, an array holds the furthest position reached in `left` on each diagonal
    (Ukkonen, "Algorithms for Approximate String Matching", 1985).
    """
    left_end = F.length(left) + 1
    right_end = F.length(right) + 1
    target_diagonal = ((right_end - left_end) / _BYTES_PER_CHAR).cast("int")
    powers = sequence(log2(left_end / _BYTES_PER_CHAR + 1).cast("int"), lit(0), lit(-1))

    def find_match_end(pos: Column, shift: Column) -> Column:
        def matches_at(start: Column, size: Column) -> Column:
            return substr(left, start, size) == substr(right, start + shift, size)

        def extend(start: Column, power: Column) -> Column:
            step = call_function("shiftleft", lit(_BYTES_PER_CHAR), power)
            return when(matches_at(start, step), start + step).otherwise(start)

        # Fast path: most diagonals mismatch within a few characters and need no binary search.
        early_mismatches = (
            when(
                ~matches_at(pos, lit((n + 1) * _BYTES_PER_CHAR)),
                pos + n * _BYTES_PER_CHAR,
            )
            for n in range(4)
        )
        match_end = coalesce(*early_mismatches, aggregate(powers, pos, extend))
        return least(match_end, left_end, right_end - shift)

    def get_edit_count(frontier: Column) -> Column:
        return shiftright(F.size(frontier), 1)

    def has_reached_end(frontier: Column) -> Column:
        return get(frontier, get_edit_count(frontier) + target_diagonal) == left_end

    def advance_frontier(frontier: Column, edits: Column) -> Column:
        def advance_diagonal(shift: Column, index: Column) -> Column:
            next_pos = (
                greatest(get(frontier, index), get(frontier, index - 1))
                + _BYTES_PER_CHAR
            )
            start = greatest(next_pos, get(frontier, index - 2), lit(1))
            return bind(start, lambda pos: find_match_end(pos, shift))

        shifts = sequence(
            -edits * _BYTES_PER_CHAR, edits * _BYTES_PER_CHAR, lit(_BYTES_PER_CHAR)
        )
        return when(has_reached_end(frontier), frontier).otherwise(
            transform(shifts, advance_diagonal)
        )

    return aggregate(
        sequence(lit(0), max_edits),
        array().cast("array<int>"),
        advance_frontier,
        lambda frontier: when(has_reached_end(frontier), get_edit_count(frontier)),
    )


def _strip_common_affixes(left: Column, right: Column) -> Column:
    """Strip the common prefix and suffix, which cost no edits and are most of a near-duplicate."""

    def trim_and_reverse(pair: Column) -> Column:
        return bind(
            _common_prefix_length(pair[0], pair[1]),
            lambda prefix_len: transform(
                pair, lambda text: reverse(substr(text, prefix_len + 1))
            ),
        )

    return bind(bind(array(left, right), trim_and_reverse), trim_and_reverse)


def _has_common_segment(left: Column, right: Column, max_edits: int) -> Column:
    """Check a cheap necessary condition for two affix-stripped strings to be within `max_edits`.

    Stripped strings need an edit at each end, so by the pigeonhole principle at least one of the
    `max_edits` - 1 segments in between is unchanged.
    """
    n_segments = max(1, max_edits - 1)
    width = ((F.length(left) - 2) / n_segments).cast("int")
    return exists(
        sequence(lit(0), lit(n_segments - 1)),
        lambda index: contains(right, substr(left, 2 + index * width, width)),
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Find the common prefix length by binary search, avoiding per-character comparisons."""

    def extend(length: Column, power: Column) -> Column:
        step = call_function("shiftleft", lit(1), power)
        is_match = substr(left, length + 1, step) == substr(right, length + 1, step)
        return when(is_match, length + step).otherwise(length)

    powers = sequence(log2(F.length(left) + 1).cast("int"), lit(0), lit(-1))
    return least(aggregate(powers, lit(0), extend), F.length(left))


def _scan_band(row_chars: Column, column_chars: Column, max_edits: int) -> Column:
    """Run Myers' bit-parallel algorithm on the diagonals within `max_edits` of the main diagonal.

    The band of each DP matrix column is encoded as bit vectors of positive and negative vertical
    deltas, one long each. The band moves down one row per column, and the distance is tracked
    along the diagonal that ends in the last cell (Hyyrö, "A Bit-Vector Algorithm for Computing
    Levenshtein and Damerau Edit Distances", 2003).
    """
    width = 2 * max_edits + 1
    band_mask = (1 << width) - 1
    padding_mask = (1 << max_edits) - 1
    length_diff = F.size(row_chars) - F.size(column_chars)

    def bitwise_or(*masks: Column) -> Column:
        return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)

    def make_state(
        column: Column, vertical_pos: Column, vertical_neg: Column, edits: Column
    ) -> Column:
        return struct(
            column.alias("column"),
            vertical_pos.cast("long").alias("rises"),
            vertical_neg.cast("long").alias("falls"),
            edits.alias("edits"),
        )

    def advance(state: Column, character: Column) -> Column:
        vertical_pos = state["rises"]
        vertical_neg = state["falls"]

        def compute_diagonal_zero(match_mask: Column) -> Column:
            return bitwise_or(
                (match_mask.bitwiseAND(vertical_pos) + vertical_pos).bitwiseXOR(
                    vertical_pos
                ),
                match_mask,
                vertical_neg,
            )

        def compute_next_state(diagonal_zero: Column) -> Column:
            horizontal_pos = bitwise_or(
                vertical_neg, bitwise_not(bitwise_or(diagonal_zero, vertical_pos))
            )
            shifted_zero = shiftright(diagonal_zero, 1)
            next_vertical_pos = bitwise_or(
                diagonal_zero.bitwiseAND(vertical_pos),
                bitwise_not(bitwise_or(shifted_zero, horizontal_pos)),
            )
            return make_state(
                state["column"] + 1,
                next_vertical_pos.bitwiseAND(band_mask),
                shifted_zero.bitwiseAND(horizontal_pos),
                state["edits"] + 1 - getbit(diagonal_zero, length_diff + max_edits),
            )

        match_mask = bitwise_or(
            *(
                when(
                    get(row_chars, state["column"] + (bit - max_edits)) == character,
                    1 << bit,
                )
                .otherwise(0)
                .cast("long")
                for bit in range(width)
            )
        )
        # The distance never decreases along a diagonal, so stop updating once it exceeds the threshold.
        next_state = bind(bind(match_mask, compute_diagonal_zero), compute_next_state)
        return when(state["edits"] <= max_edits, next_state).otherwise(state)

    initial_state = make_state(
        lit(0), lit(band_mask - padding_mask), lit(padding_mask), F.abs(length_diff)
    )
    return aggregate(
        column_chars,
        initial_state,
        advance,
        lambda state: when(state["edits"] <= max_edits, state["edits"]),
    )
