"""Edit-distance similarity join that matches lines to earlier ones, using only DataFrame functions.

An edit affects at most one of a line's disjoint segments. If a line has more segments than allowed
edits, the remaining segments appear unchanged in any line within the threshold, shifted by at most
the number of preceding edits. Lines of similar length are indexed by fixed-width segments, and
source lines probe the index with every substring that could match (Li et al., "Pass-Join", 2011).
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, groupby
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bitwise_not,
    call_function,
    coalesce,
    col,
    concat,
    contains,
    count,
    decode,
    encode,
    exists,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm.columns import (
    hint_hash_join,
    bind,
    hash_bucket,
    explode_range,
    complex_literal,
)
from tillhouse.llm.crowds import find_candidate_clusters, match_within_clusters
from tillhouse.llm.edit_distance import banded_edit_distance, wide_edit_distance
from tillhouse.session import scoped_settings, shuffle_partitions
from tillhouse.sources.files import Steps

# Minimum number of positional zones per line, so that a probe only matches nearby segments.
_NUM_ZONES = 5
# Wider segments would increase row size while barely reducing false positives.
_MAX_SEGMENT_WIDTH = 24
# Number of subsequent segments checked when filtering a segment match.
_LOOKAHEAD_SEGMENTS = 4
# A slice is repetitive if a sample of this many bytes recurs within the same number of bytes.
_PERIOD = 32
# A tile's segments are held in a hash table that can't spill. This many take about 128 MB.
_TILE_SEGMENTS = 1_190_000
# Each pass shuffles about this multiple of the text size, then frees its shuffle files.
_PASS_SHARE, _LEAST_PASS_BYTES = 1.1, 250_000_000
# Approximate overhead per shuffled row, excluding its text.
_ROW_BYTES = 24
# A line's candidates are verified in rounds ending at these ranks, plus a final round for the rest.
_ROUND_RANK_LIMITS = (2, 16)
# Lets the join on tile and segment reuse the partitioning by tile alone.
_COPARTITION_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
# With lines sorted by length, small Parquet pages let a pass skip most lengths it doesn't need.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}


@dataclass(frozen=True)
class _EditThreshold:
    min_edits: int
    percent: int

    def at(self, length: int) -> int:
        return max(self.min_edits, length * self.percent // 100)

    def of(self, length: Column) -> Column:
        scaled_edits = call_function(
            "div", length.cast("long") * self.percent, lit(100)
        )
        return greatest(lit(self.min_edits), scaled_edits.cast("int"))


class _Zone(NamedTuple):
    """The segments in a length band that start at offsets `low` to `high` from the line's midpoint.

    A qualifying run (see `_find_matching_runs`) never starts within `tail` characters of the end
    of a line. Lines are hash-partitioned into `blocks` and their sources into `source_blocks`.
    Each (block, source block) pair forms a tile.
    """

    shortest: int
    longest: int
    max_edits: int
    width: int
    low: int
    high: int
    tail: int
    blocks: int
    source_blocks: int
    block_lines: int

    @property
    def shuffled_bytes(self) -> int:
        """Estimated shuffle size. Sources count double, as adjacent bands also contribute them."""
        slice_bytes = (
            self.high - self.low + (_LOOKAHEAD_SEGMENTS + 2) * self.width + _ROW_BYTES
        )
        source_bytes = 2 * self.blocks * (slice_bytes + self.max_edits)
        return (
            self.blocks
            * self.block_lines
            * (self.source_blocks * slice_bytes + source_bytes)
        )


def find_duplicate_lines(
    lines: DataFrame,
    min_edits: int,
    min_length: int,
    edit_percent: int = 0,
    tile_lines: int = 500_000,
) -> DataFrame:
    """Find lines that equal an earlier line or are within their edit threshold of one.

    A line's threshold is `edit_percent` of its own length, rounded down, and at least `min_edits`.
    `lines` needs a `line` column and a `place` column of any orderable type; rows with the same
    `place` must have the same `line`. Returns `place`, `source` (the place of a matching earlier
    line) and `edits` (their edit distance). Lines shorter than `min_length` only match exactly.
    Each task probes its index partition with about `tile_lines` lines per nearby length band.
    """
    if min_length <= min_edits:
        raise ValueError("min_length must exceed min_edits.")
    if not 0 <= edit_percent < 100:
        raise ValueError("edit_percent must be from 0 to 99.")
    threshold = _EditThreshold(min_edits, edit_percent)
    with Steps(lines.sparkSession) as steps:
        exact_matches, first_occurrences = _deduplicate_by_hash(lines, steps)
        # The materialised side's `place` needs no cast, so `distinct` can reuse the join's shuffle.
        distinct_lines = (
            hint_hash_join(first_occurrences)
            .join(lines.filter(F.length("line") >= min_length), "place")
            .distinct()
            .select("id", "line", F.length("line").alias("length"))
        )
        with scoped_settings(lines.sparkSession, _SMALL_PAGE_OPTIONS):
            distinct_lines = steps.store(distinct_lines.sortWithinPartitions("length"))
        near_matches = (
            _find_near_duplicate_lines(distinct_lines, threshold, tile_lines, steps)
            .join(first_occurrences, "id")
            .join(first_occurrences.toDF("source", "source_id"), "source_id")
        )
        return steps.keep(
            exact_matches.union(near_matches.select("place", "source", "edits"))
        )


def _deduplicate_by_hash(
    lines: DataFrame, output_steps: Steps
) -> tuple[DataFrame, DataFrame]:
    """Return exact duplicates, and each distinct line's first `place` with an order-preserving `id`."""
    with Steps(lines.sparkSession) as steps:
        digest = substring(unhex(sha2("line", 256)), 1, 16)
        hashed = steps.store(lines.select("place", digest.alias("digest")))
        digest_groups = steps.store(
            hashed.groupBy("digest").agg(
                F.min("place").alias("place"), count("*").alias("n")
            )
        )
        duplicate_groups = digest_groups.filter("n > 1").select(
            "digest", col("place").alias("source")
        )
        exact_matches = (
            hashed.join(hint_hash_join(duplicate_groups), "digest")
            .filter(col("source") < col("place"))
            .select("place", "source", lit(0).alias("edits"))
        )
        first_occurrences = digest_groups.select("place").orderBy("place")
        first_occurrences = first_occurrences.withColumn(
            "id", monotonically_increasing_id()
        )
        return output_steps.store(exact_matches), output_steps.store(first_occurrences)


def _find_near_duplicate_lines(
    lines: DataFrame, threshold: _EditThreshold, tile_lines: int, steps: Steps
) -> DataFrame:
    """Find near-duplicates among distinct lines without generating all pairs in large groups.

    Each line is first compared with the earliest lines that have a similar prefix or suffix, which
    resolves a group of near-duplicates in linear time. Only unmatched lines get the full search:
    by direct comparison within their cluster, if any, and via the index against all other lines.
    """
    spark = lines.sparkSession
    with Steps(spark) as blocking_steps:
        initial_matches = _verify_candidates(
            _likely_pairs(lines, blocking_steps), lines, threshold, steps
        )
    with Steps(spark) as cluster_steps:
        matched_flags = initial_matches.select("id", lit(True).alias("settled"))
        labels = find_candidate_clusters(lines, cluster_steps).join(
            matched_flags, "id", "full"
        )
        labels = hint_hash_join(steps.store(labels.fillna({"settled": False})))
    labelled = steps.store(lines.join(labels, "id"))
    unmatched = lines.join(labels, "id", "left").filter("settled IS NOT TRUE")
    pairs = list(
        _generate_candidate_pairs(
            unmatched, labelled.filter("settled"), threshold, tile_lines, steps
        )
    )
    if not pairs:
        return initial_matches
    matches = _verify_candidates(
        reduce(DataFrame.union, pairs), lines, threshold, steps, _ROUND_RANK_LIMITS
    )
    cluster_members = labelled.filter("crowd IS NOT NULL")
    match_fn = partial(_match_within_threshold, threshold)
    return initial_matches.union(
        match_within_clusters(cluster_members, matches, threshold.of, match_fn, steps)
    )


def _likely_pairs(lines: DataFrame, steps: Steps) -> DataFrame:
    """Pair each line with the earliest lines of similar length sharing a substring near either end."""
    width = least(F.ceil(col("length") / 3), lit(24)).cast("int")
    length_bucket = floor(log(1.1, "length"))
    starts = lit(1), width + 1, -2 * width, -width
    blocking_keys = (
        xxhash64(length_bucket, substr("line", start, width)) for start in starts
    )
    postings = steps.store(
        lines.select("id", explode(array(*blocking_keys)).alias("key"))
    )
    earliest_per_key = steps.store(
        postings.groupBy("key")
        .agg(F.min("id").alias("source_id"), count("*").alias("n_lines"))
        .filter("n_lines > 1")
    )
    pairs = postings.join(hint_hash_join(earliest_per_key), "key").filter(
        "source_id < id"
    )
    return steps.store(pairs.select("id", "source_id").distinct())


def _generate_candidate_pairs(
    lines: DataFrame,
    extra_sources: DataFrame,
    threshold: _EditThreshold,
    tile_lines: int,
    output_steps: Steps,
) -> Iterator[DataFrame]:
    """Pair each line with every earlier source that shares a qualifying run of segments.

    Yields one materialised DataFrame per pass. Sources come from both `lines` and `extra_sources`.
    If the inputs have a `crowd` (cluster ID) column, pairs within the same cluster are excluded.
    """
    spark = lines.sparkSession
    band_stats = (
        lines.groupBy(floor(log(1.25, "length")))
        .agg(
            F.min("length"),
            F.max("length"),
            count("*"),
            F.sum("length").alias("characters"),
        )
        .collect()
    )
    shuffle_budget = max(
        _LEAST_PASS_BYTES, _PASS_SHARE * sum(row.characters for row in band_stats)
    )
    zones_by_band = (
        list(_plan_zones(*row[1:4], threshold, tile_lines))
        for row in sorted(band_stats)
    )
    for pass_zones in _plan_passes(zones_by_band, shuffle_budget):
        with Steps(spark) as steps, scoped_settings(spark, _COPARTITION_JOIN_CONF):
            candidates, *extra_batches = (
                _join_on_segments(lines, extra_sources, zones, threshold)
                for zones in _plan_passes(
                    ([zone] for zone in pass_zones), shuffle_budget
                )
            )
            if extra_batches:
                candidates = reduce(
                    DataFrame.union, map(steps.store, (candidates, *extra_batches))
                ).distinct()
            ordered_ids = (fn("id", "source_id") for fn in (greatest, least))
            pairs = output_steps.store(
                candidates.select(*ordered_ids).toDF("id", "source_id")
            )
        yield pairs


def _plan_passes(
    zone_groups: Iterable[list[_Zone]], shuffle_budget: float
) -> Iterator[list[_Zone]]:
    """Greedily batch zone groups while their estimated shuffle fits in `shuffle_budget` bytes."""
    zones = []
    for group in zone_groups:
        if (
            zones
            and sum(zone.shuffled_bytes for zone in zones + group) > shuffle_budget
        ):
            yield zones
            zones = []
        zones += group
    if zones:
        yield zones


def _plan_zones(
    shortest: int,
    longest: int,
    n_lines: int,
    threshold: _EditThreshold,
    tile_lines: int,
) -> Iterator[_Zone]:
    """Split a length band into zones whose tiles each fit in one task.

    As the line count grows, narrower zones are preferred over more blocks: an extra zone only
    duplicates the probes at its boundary, whereas an extra block duplicates all of them.
    """
    # Use two more segments than edits, since unrelated lines often share one but rarely two. A
    # width that is valid for a given length is also valid for that length plus 100.
    lengths = range(shortest, longest + 1)[:100]
    width = max(1, min(length // (threshold.at(length) + 2) for length in lengths))
    width = min(width, _MAX_SEGMENT_WIDTH)
    tail = min(length - threshold.at(length) * width for length in lengths)
    segments_per_zone = max(
        1, min(ceil(longest // width / _NUM_ZONES), _TILE_SEGMENTS // n_lines)
    )
    blocks = ceil(n_lines / _TILE_SEGMENTS)
    tiling = blocks, ceil(n_lines / tile_lines), ceil(n_lines / blocks)
    for start in range(0, longest - tail + 1, segments_per_zone * width):
        low = start - longest // 2
        high = low + segments_per_zone * width - 1
        yield _Zone(
            shortest, longest, threshold.at(longest), width, low, high, tail, *tiling
        )


def _join_on_segments(
    lines: DataFrame,
    extra_sources: DataFrame,
    zones: list[_Zone],
    threshold: _EditThreshold,
) -> DataFrame:
    """Return the distinct (line, source) pairs whose qualifying run may start in these zones."""
    # One join per segment width makes the offsets constants, which keeps rows and the join loop small.
    runs = (
        _find_matching_runs(lines, extra_sources, list(same_width_zones), threshold)
        for _, same_width_zones in groupby(zones, lambda zone: zone.width)
    )
    return reduce(DataFrame.union, runs).distinct()


def _find_matching_runs(
    lines: DataFrame,
    extra_sources: DataFrame,
    zones: list[_Zone],
    threshold: _EditThreshold,
) -> DataFrame:
    """Return one row per run of segments shared with a source that could be the qualifying run.

    For a source within the threshold, the cumulative segment count eventually exceeds the
    cumulative edit count. The qualifying run starts where it does so permanently. Each segment
    before it therefore accounts for one edit, and for any k the next k segments contain at most k
    edits (Qin and Xiao, "Pigeonring", 2018). The first condition prunes false positives near the
    end of a line, and the second prunes them elsewhere.
    """
    length = col("length")
    start = col("start")
    width = zones[0].width
    # The join reads strings in place, but would copy a binary value for every key match.
    context, lookahead = (col(name).cast("binary") for name in ("context", "ahead"))
    previous_hash = xxhash64(substring(context, 1, width))
    segments = _extract_segments(lines, zones).select(
        "tile",
        "key",
        "id",
        "crowd",
        # Every field takes eight bytes in the hash table, so pack start and length into one long.
        (shiftleft(coalesce(start, lit(-1)).cast("long"), 32) + length).alias("place"),
        previous_hash.alias("previous"),
        substring(context, 2 * width + 1, _LOOKAHEAD_SEGMENTS * width)
        .cast("string")
        .alias("ahead"),
    )
    probes = (
        _extract_probes(lines, extra_sources, zones, threshold)
        .withColumn("context", col("context").cast("string"))
        .withColumnsRenamed(
            {name: f"source_{name}" for name in ("id", "crowd", "length", "start")}
        )
    )

    length = col("place").bitwiseAND(0xFFFFFFFF)
    start = shiftright("place", 32)
    start = when(start >= 0, start)
    shift = col("source_start") - start
    length_diff = col("source_length") - length
    shift_or_zero = coalesce(shift, lit(0))
    is_shift_valid = F.abs(shift_or_zero) + F.abs(
        length_diff - shift_or_zero
    ) <= threshold.of(length)
    n_preceding = call_function("div", coalesce(start, lit(0)), lit(width))
    remaining_edits = threshold.of(length) - n_preceding
    is_suffix_length_valid = (
        coalesce(F.abs(length_diff - shift), lit(0)) <= remaining_edits
    )
    is_run_start = previous_hash != col("previous")
    lookahead_edits = _edit_lower_bound(
        lookahead, substring(context, 2 * width + 1, F.length(lookahead))
    )
    is_order_valid = col("either_way") | (col("source_id") < col("id"))
    is_eligible = (
        is_order_valid
        & is_shift_valid
        & is_suffix_length_valid
        & (col("crowd") != col("source_crowd"))
    )
    is_candidate = (
        is_eligible
        & _passes_half_segment_filter(context, lookahead, width)
        & is_run_start
    )
    return (
        probes.join(_build_segment_index(segments), ["tile", "key"])
        .filter(
            when(
                is_candidate,
                least(remaining_edits, lit(_LOOKAHEAD_SEGMENTS)) - lookahead_edits,
            )
            >= 0
        )
        .select("id", "source_id")
    )


def _passes_half_segment_filter(
    context: Column, lookahead: Column, width: int
) -> Column:
    """Cheaply prefilter for at most one edit in the next segment and two in the next two.

    This holds for every qualifying run. Each half-segment not found nearby in the source costs
    at least one edit.
    """

    def matches_nearby(low: int, high: int, max_shift: int) -> Column:
        window = substring(
            context, 2 * width + low - max_shift + 1, high - low + 2 * max_shift
        )
        return contains(window, substring(lookahead, low + 1, high - low))

    # Checking more halves would push the join loop over the JVM's method size limit for JIT compilation.
    boundaries = [i * width // 2 for i in range(5)]
    first, second, third, fourth = map(
        matches_nearby, boundaries, boundaries[1:], (0, 1, 1, 2)
    )
    return (first | second) & (third | fourth | (first & second))


def _edit_lower_bound(lookahead: Column, source_lookahead: Column) -> Column:
    """Return a lower bound on the edits in the lookahead segments; 0 only for an exact match.

    The source is truncated to the same length, which can count each edit twice.
    """
    texts = (decode(text, "ISO-8859-1") for text in (lookahead, source_lookahead))
    # `levenshtein` returns -1 above its threshold, which `pmod` maps to the threshold plus one.
    distance = pmod(
        levenshtein(*texts, 2 * _LOOKAHEAD_SEGMENTS), lit(2 * _LOOKAHEAD_SEGMENTS + 2)
    )
    return when(lookahead == source_lookahead, 0).otherwise(shiftright(distance + 1, 1))


def _build_segment_index(segments: DataFrame) -> DataFrame:
    """Sort segments by key within partitions and hint them as the hash join's build side.

    The hash table stores rows in insertion order. Sorting makes rows with the same key contiguous,
    so a probe avoids a CPU cache miss on each one.
    """
    # Spark optimises away a sort that feeds a join unless there is a generator in between.
    sorted_segments = segments.sortWithinPartitions("key").withColumn(
        "id", explode(array("id"))
    )
    return sorted_segments.hint("shuffle_hash")


def _extract_segments(lines: DataFrame, zones: list[_Zone]) -> DataFrame:
    length = col("length")
    width = lit(zones[0].width)
    midpoint = shiftright(length, 1)
    zone_start = midpoint + col("low")
    return _extract_substrings(
        lines,
        zones,
        in_reach=length.between(col("shortest"), col("longest")),
        blocks=(hash_bucket(col("blocks"), "id"), explode_range(col("source_blocks"))),
        first=zone_start + pmod(-zone_start, width),
        last=midpoint + col("high"),
        step=width,
        padding=b"\xfe",
    )


def _extract_probes(
    lines: DataFrame,
    extra_sources: DataFrame,
    zones: list[_Zone],
    threshold: _EditThreshold,
) -> DataFrame:
    """Extract the source substrings that could match a segment in these zones.

    Two indexed lines from different bands are only compared in the longer line's band, whose
    threshold is at least as large. `either_way` lets them pair regardless of which is earlier.
    """
    length = col("length")
    shortest = col("shortest")
    max_edits = col("max_edits")
    sources = lines.withColumn("indexed", lit(True)).unionByName(
        extra_sources.withColumn("indexed", lit(False))
    )
    longest = col("longest") + when(col("indexed"), 0).otherwise(max_edits)
    # An edit on either side shifts a segment by at most half a character relative to the midpoint.
    midpoint = shiftright(length, 1)
    max_shift = shiftright(max_edits + 1, 1)
    return _extract_substrings(
        sources,
        zones,
        in_reach=length.between(shortest - threshold.of(shortest), longest),
        blocks=(explode_range(col("blocks")), hash_bucket(col("source_blocks"), "id")),
        first=midpoint + col("low") - max_shift,
        last=midpoint + col("high") + max_shift,
        step=lit(1),
        padding=b"\xff",
        either_way=col("indexed") & (length < shortest),
    )


def _extract_substrings(
    lines: DataFrame,
    zones: list[_Zone],
    in_reach: Column,
    blocks: tuple[Column, Column],
    first: Column,
    last: Column,
    step: Column,
    padding: bytes,
    **extra_columns: Column,
) -> DataFrame:
    """Return the join `key` of the substring at each `start`, with `context` from one width earlier.

    All zones must have the same width. Lines are left-padded with `padding`, a sentinel byte that
    never occurs on the other side of the join. Line slices (`stretch`) and `extra_columns` are
    repartitioned by tile before being exploded into the much larger set of substrings. Duplicate
    contexts in a repetitive slice are collapsed into one row with a null `start`.
    """
    *tile_offsets, n_tiles = accumulate(
        (zone.blocks * zone.source_blocks for zone in zones), initial=0
    )
    fields = ", ".join(f"{name}: int" for name in (*_Zone._fields, "first_tile"))
    zone_rows = [
        zone._asdict() | {"first_tile": tile} for zone, tile in zip(zones, tile_offsets)
    ]
    length, width = col("length"), zones[0].width
    length_range = (
        zones[0].shortest - zones[0].max_edits,
        zones[-1].longest + zones[-1].max_edits,
    )
    first = greatest(first, lit(0))
    last = least(last, length - col("tail"))
    # Each row is copied into the join, so limit its context to the neighbouring segments.
    context_size = lit((_LOOKAHEAD_SEGMENTS + 2) * width + _LOOKAHEAD_SEGMENTS)
    line_slice = substr("line", first + 1, last - first + context_size)
    all_offsets = sequence(lit(0), col("last") - col("first"), step)
    distinct_offsets = bind(
        col("stretch"), lambda text: _distinct_offsets(text, all_offsets, context_size)
    )
    offsets = when(bind(col("stretch"), _is_repetitive), distinct_offsets).otherwise(
        all_offsets
    )
    offset = col("offset")
    context = substr("stretch", greatest(offset, bitwise_not(offset)) + 1, context_size)
    tile = col("first_tile") + col("block") * col("source_blocks") + col("source_block")
    # Treat an unclustered line as a singleton cluster.
    cluster_id = coalesce(*(name for name in ("crowd", "id") if name in lines.columns))
    return (
        lines.filter(length.between(*length_range))
        .withColumn("crowd", cluster_id)
        .withColumn(
            "line", concat(lit(padding * width), _last_bytes(col("line"), length))
        )
        .select("*", inline(complex_literal(zone_rows, f"array<struct<{fields}>>")))
        .filter(in_reach & (first <= last))
        .select("*", blocks[0].alias("block"), blocks[1].alias("source_block"))
        .withColumns(
            dict(tile=tile, first=first, last=last, stretch=line_slice, **extra_columns)
        )
        .repartitionById(n_tiles, "tile")
        .withColumn("offsets", offsets)
        # Referencing `stretch` in the generator makes Spark read it once instead of copying it per row.
        # An inner `explode` would evaluate the offsets a second time for its non-empty check.
        .withColumn(
            "offset", explode_outer(when(F.length("stretch") > 0, col("offsets")))
        )
        .withColumns(
            {"context": context, "start": when(offset >= 0, col("first") + offset)}
        )
        # The tile and a 32-bit hash pack into one long, for which Spark has a much faster hash table.
        .withColumn("key", F.hash(substring("context", width + 1, width)))
    )


def _is_repetitive(text: Column) -> Column:
    """Detect repetition with a cheap heuristic, used only to decide whether to deduplicate contexts."""

    def sample_repeats(sample_index: Column) -> Column:
        pos = sample_index * _PERIOD + 1
        size = lit(_PERIOD)
        return contains(substr(text, pos + 1, 2 * size), substr(text, pos, size))

    last_sample = greatest((F.length(text) / _PERIOD).cast("int") - 1, lit(0))
    return exists(sequence(lit(0), last_sample), sample_repeats)


def _distinct_offsets(text: Column, offsets: Column, context_size: Column) -> Column:
    """Return one offset per distinct context, bitwise-inverted if the context occurs more than once."""

    def hash_context(offset: Column) -> Column:
        digest = xxhash64(substr(text, offset + 1, context_size))
        return struct(digest.alias("digest"), offset.alias("offset"))

    def deduplicate(sorted_entries: Column) -> Column:
        def encode_offset(entry: Column, index: Column) -> Column:
            equals_previous, equals_next = (
                get(sorted_entries, index + delta)["digest"].eqNullSafe(entry["digest"])
                for delta in (-1, 1)
            )
            offset = entry["offset"]
            return when(
                ~equals_previous,
                when(equals_next, bitwise_not(offset)).otherwise(offset),
            )

        return array_compact(transform(sorted_entries, encode_offset))

    return bind(sort_array(transform(offsets, hash_context)), deduplicate)


def _last_bytes(text: Column, length: Column) -> Column:
    """Keep the last UTF-8 byte of each character, so substrings can be accessed directly by offset.

    This never increases the edit distance between two lines, so it causes no false negatives.
    """
    encoded = encode(text, "UTF-8")
    leading_bytes_pattern = r"[\xC0-\xFF][\x80-\xBF]*(?=[\x80-\xBF])"
    last_bytes = encode(
        regexp_replace(decode(encoded, "ISO-8859-1"), leading_bytes_pattern, ""),
        "ISO-8859-1",
    )
    return when(octet_length(text) == length, text.cast("binary")).otherwise(last_bytes)


def _verify_candidates(
    pairs: DataFrame,
    lines: DataFrame,
    threshold: _EditThreshold,
    output_steps: Steps,
    rank_limits: Sequence[int] = (),
) -> DataFrame:
    """Return the earliest `source_id` within the threshold for each `id` in the materialised pairs.

    Each entry in `rank_limits` defines a round that verifies candidates up to that rank. Matched
    lines are excluded from later rounds.
    """
    ids = pairs.select(explode(array("id", "source_id")).alias("id")).distinct()
    with Steps(lines.sparkSession) as steps:
        candidate_lines = steps.store(
            lines.join(hint_hash_join(ids), "id", "semi").select("id", "line")
        )
        if rank_limits:
            rank = row_number().over(Window.partitionBy("id").orderBy("source_id"))
            pairs = steps.store(pairs.withColumn("rank", rank))
        matches = []
        for max_rank in rank_limits:
            in_round = col("rank") <= max_rank
            matches.append(
                output_steps.store(
                    _find_earliest_matches(
                        pairs.filter(in_round), candidate_lines, threshold
                    )
                )
            )
            pairs = steps.store(pairs.filter(~in_round).join(matches[-1], "id", "anti"))
            if pairs.isEmpty():
                break
        else:
            matches.append(
                output_steps.store(
                    _find_earliest_matches(pairs, candidate_lines, threshold)
                )
            )
    return reduce(DataFrame.union, matches)


def _match_within_threshold(
    threshold: _EditThreshold, line: Column, source_id: Column, source: Column
) -> Column:
    """Return a struct of `source_id` and `edits`, or null if the distance exceeds the threshold."""

    def build_match(edits: Column) -> Column:
        match = struct(source_id.alias("source_id"), edits.alias("edits"))
        return when(edits.isNotNull(), match)

    distance = coalesce(
        banded_edit_distance(line, source, threshold.min_edits),
        wide_edit_distance(line, source, threshold.of(F.length(line))),
    )
    return bind(distance, build_match)


def _find_earliest_matches(
    pairs: DataFrame, lines: DataFrame, threshold: _EditThreshold
) -> DataFrame:
    match = _match_within_threshold(
        threshold, *map(col, ("line", "source_id", "source_line"))
    )
    return (
        pairs.join(lines.toDF("source_id", "source_line"), "source_id")
        # The comparison is CPU-heavy for its input size, so stop AQE from coalescing partitions.
        .repartition(shuffle_partitions(pairs.sparkSession), "id")
        .join(lines, "id")
        .groupBy("id")
        .agg(F.min(match).alias("match"))
        .filter(col("match").isNotNull())
        .select("id", "match.*")
    )
