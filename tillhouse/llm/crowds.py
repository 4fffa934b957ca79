"""Near-duplicate matching for clusters of lines that share boilerplate, such as a signature.

An index can't distinguish these lines and would emit nearly every pair as a candidate. Instead,
each line is compared directly against blocks of other lines. The cost is still quadratic in the
number of unmatched lines per cluster, but no pairs are shuffled or materialised.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    left,
    lit,
    log,
    octet_length,
    right,
    sequence,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.columns import hint_hash_join
from tillhouse.session import shuffle_partitions
from tillhouse.sources.files import Steps

_PASSAGE_LENGTH = 54
_SENTENCE_END = "[.!?。]"
_MIN_CLUSTER_SIZE = 32
# Approximate total characters per block. Each block is collected into a single array of lines.
_BLOCK_CHARACTERS = 250_000
_BLOCK_KEYS = ["crowd", "band", "block"]


def find_candidate_clusters(lines_df: DataFrame, steps: Steps) -> DataFrame:
    """Return the `id` and cluster key (`crowd`) of lines with a frequent sentence, prefix or suffix.

    The cluster key is the hash of the line's most frequent passage. It only determines where two
    lines are compared, not whether they are compared.
    """
    line = col("line")
    passage_length = lit(_PASSAGE_LENGTH)
    affixes = array(left(line, passage_length), right(line, passage_length))
    postings_df = steps.store(
        lines_df.select(
            "id", explode(concat(affixes, split(line, _SENTENCE_END))).alias("passage")
        )
        .filter(octet_length("passage") >= passage_length)
        .select("id", xxhash64("passage").alias("crowd"))
    )
    frequent_df = steps.store(
        postings_df.groupBy("crowd").count().filter(col("count") >= _MIN_CLUSTER_SIZE)
    )
    return (
        postings_df.join(hint_hash_join(frequent_df), "crowd")
        .groupBy("id")
        .agg(F.max(struct("count", "crowd"))["crowd"].alias("crowd"))
    )


def match_within_clusters(
    members_df: DataFrame,
    matches: DataFrame,
    max_edits: Callable[[Column], Column],
    match_fn: Callable[[Column, Column, Column], Column],
    steps: Steps,
) -> DataFrame:
    """Merge each unresolved line's first match in its cluster into `matches`, keeping the earliest.

    `members_df` must be materialised, with `id`, `line`, `length`, `crowd` and a `settled` flag for
    lines that are already resolved. `max_edits` maps a length to its edit distance threshold.
    `match_fn` takes a line, a source id and the source line, and returns a struct of `source_id`
    and `edits`, or null if the distance exceeds the threshold.
    """
    if members_df.isEmpty():
        return matches
    length = col("length")
    n_partitions = shuffle_partitions(members_df.sparkSession)
    char_offset = (
        F.sum(length).over(Window.partitionBy("crowd", "band").orderBy("id")) - length
    )
    sources_df = steps.store(
        members_df.withColumn("band", _length_band(length))
        .withColumn("block", floor(char_offset / _BLOCK_CHARACTERS))
        .select("id", *_BLOCK_KEYS)
        .join(members_df.select("id", "line").hint("merge"), "id")
    )
    block_starts_df = sources_df.groupBy(_BLOCK_KEYS).agg(F.min("id").alias("first_id"))
    # Comparisons are expensive relative to the data size, so AQE must not coalesce the partitions.
    blocks_df = (
        sources_df.repartition(n_partitions, *_BLOCK_KEYS)
        .groupBy(_BLOCK_KEYS)
        .agg(
            sort_array(
                collect_list(struct("id", "line", F.length("line").alias("length")))
            )
        )
        .toDF(*_BLOCK_KEYS, "sources")
    )
    length_bounds = greatest(length - max_edits(length), lit(1)), length + max_edits(
        length
    )

    def keep_first_match(acc: Column, source: Column) -> Column:
        length_in_range = F.abs(source["length"] - length) <= max_edits(length)
        should_compare = acc.isNull() & (source["id"] < col("before")) & length_in_range
        return when(
            should_compare, match_fn(col("line"), source["id"], source["line"])
        ).otherwise(acc)

    null_match = lit(None).cast(matches.select("source_id", "edits").schema)
    # Process block 0 first, so that lines matched there skip blocks that start after their source.
    for block_filter in ("block = 0", "block > 0"):
        if sources_df.filter(block_filter).isEmpty():
            break
        new_matches_df = (
            members_df.filter(~col("settled"))
            .join(hint_hash_join(matches), "id", "left")
            .withColumn("before", coalesce("source_id", "id"))
            .withColumn("band", explode(sequence(*map(_length_band, length_bounds))))
            .join(block_starts_df.filter(block_filter), ["crowd", "band"])
            .filter("first_id < before")
            .repartition(n_partitions, *_BLOCK_KEYS)
            .join(blocks_df.hint("merge"), _BLOCK_KEYS)
            .select(
                "id", aggregate("sources", null_match, keep_first_match).alias("match")
            )
        )
        matches = steps.store(
            new_matches_df.union(matches.select("id", struct("source_id", "edits")))
            .groupBy("id")
            .agg(F.min("match").alias("match"))
            .filter(col("match").isNotNull())
            .select("id", "match.*")
        )
    return matches


def _length_band(length: Column) -> Column:
    return floor(log(1.1, length))
