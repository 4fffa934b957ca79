"""Near-duplicate document clustering using an exact Jaccard similarity join on word shingles.

1. Compute PartEnum signatures for each document and shuffle only the signatures.
2. Assign rows that share a signature to a candidate bucket (*cell*), keyed by a representative
   row. Signatures with the same representative map to the same cell, so a cluster of duplicates
   produces a few cells instead of one per signature.
3. Compare the texts in each cell in bounded-size tiles, emitting one edge per member instead of all
   pairs. Large cells are first split into overlapping tiles, which connect a cluster of duplicates
   in linear time. Only members outside the cell's largest component are then compared with all
   other members.
4. Compute the connected components of the edges to get the clusters.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillhouse.llm.batches import run_starts, mix64, text_bytes, to_binary, iter_slices
from tillhouse.llm.columns import (
    hint_hash_join,
    hash_bucket,
    explode_range,
    text_or_empty,
)
from tillhouse.llm.partenum import signatures
from tillhouse.llm.shingles import merge_similar, shingle_sets
from tillhouse.operators.graphs import connected_components
from tillhouse.session import shuffle_partitions
from tillhouse.sources.files import Steps, materialize

_SIGNATURES_PER_SHARD = 1_000_000
_BLOCK_BYTES = 2 << 20
# Minimum sample count for a signature to be a hot key, and the cap on hot keys sent to tasks.
_HOT_SIGHTINGS, _MAX_HOT_SIGNATURES = 8, 250_000


@dataclass(frozen=True)
class JoinSettings:
    """Settings for matching texts whose `width`-word shingles have Jaccard >= `threshold`.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than `width` words is a
    single shingle. Null or blank texts have no shingles and never match. Shingles are compared by
    64-bit hash.

    `block_rows` and `sample_share` affect only the execution plan, not the result. Each tile holds
    two blocks of about `block_rows` rows, and `sample_share` is the fraction of rows sampled to
    detect hot signatures.
    """

    width: int = 5
    threshold: float = 0.8
    block_rows: int = 256
    sample_share: float = 1 / 64

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.exact_threshold <= 1:
            raise ValueError(
                "The width must be positive, and the threshold above 0 and up to 1."
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def find_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Map each near-duplicate `doc_id` to its `component_id`, the smallest id in its cluster.

    The document with the smallest id is not itself returned. Only `doc_id` and `text` are read.
    Rows with the same id are treated as one document, which can match on any of its texts. Rows
    with a null id never match. Empty input returns no rows.
    """
    texts = (
        docs.filter(col("doc_id").isNotNull())
        .select(col("doc_id").cast("long"), text_or_empty("text").alias("text"))
        .withColumn("row", xxhash64("doc_id", "text"))
    )
    with Steps(docs.sparkSession) as steps:
        cells = steps.store(_build_cells(texts.select("row", "text"), settings, steps))
        # Fraction of a block's capacity used by each member.
        load = greatest(
            octet_length("text") / _BLOCK_BYTES, lit(1 / settings.block_rows)
        )
        members = texts.join(hint_hash_join(cells), "row").distinct()
        members = steps.store(members.withColumn("load", least(load, lit(1.0))))
        cell_sizes = steps.store(
            members.groupBy("cell").agg(_block_count(lit(True)).alias("n_blocks"))
        )
        components = connected_components(
            _links(_overlapping_tiles(members, cell_sizes), settings)
        )

        large_cells = steps.store(cell_sizes.filter(col("n_blocks") > 1))
        if not large_cells.isEmpty():
            tiles = _remaining_tiles(
                members.join(large_cells, "cell", "semi"), components, steps
            )
            components = connected_components(_links(tiles, settings).union(components))
    return components.toDF("doc_id", "component_id")


def jaccard_components(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (possibly its own id) for each input row."""

    @arrow_udf("long")
    def count_shingles(texts: pa.Array) -> pa.Array:
        sizes = [
            shingle_sets(texts[chunk], settings.width).sizes
            for chunk in iter_slices(texts)
        ]
        return pa.array(np.concatenate(sizes))

    return (
        docs.select("doc_id", count_shingles(text_or_empty("text")).alias("n_shingles"))
        .join(find_near_duplicates(docs, settings), "doc_id", "left")
        .withColumn("component_id", coalesce("component_id", "doc_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the rows with the smallest id in each cluster, preserving all columns.

    Rows with the same id and text are deduplicated by keeping the one whose JSON representation
    sorts first. Rows with a null id are always kept.
    """
    duplicates = find_near_duplicates(docs, settings)
    canonical_docs = docs.join(
        duplicates, docs["doc_id"] == duplicates["doc_id"], "anti"
    )
    repeated_ids = materialize(
        docs.groupBy("doc_id").count().filter(col("count") > 1).dropna()
    )
    if repeated_ids.isEmpty():
        return canonical_docs
    join_condition = canonical_docs["doc_id"] == repeated_ids["doc_id"]
    deduplicated = (
        canonical_docs.join(repeated_ids, join_condition, "semi")
        .select(struct("*").alias("row"))
        .groupBy("row.doc_id", "row.text")
        .agg(min_by("row", to_json("row")).alias("row"))
    )
    return canonical_docs.join(repeated_ids, join_condition, "anti").union(
        deduplicated.select("row.*")
    )


@dataclass(frozen=True)
class _HotSignatures:
    """Sorted hot signatures, each with a fixed representative so it can be salted across shards."""

    signatures: np.ndarray
    holders: np.ndarray

    def holds(self, signed: np.ndarray) -> np.ndarray:
        if len(self.signatures) == 0:
            return np.zeros(len(signed), bool)
        return (
            self.signatures.take(self.signatures.searchsorted(signed), mode="clip")
            == signed
        )


def _iter_signatures(
    batches: Iterator[pa.RecordBatch], settings: JoinSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for chunk in iter_slices(batch["text"]):
            sets = shingle_sets(batch["text"][chunk], settings.width)
            set_indices, sigs = signatures(sets, settings.exact_threshold)
            yield batch["row"].to_numpy()[chunk][set_indices], sigs


def _sample_signatures(
    texts: DataFrame, settings: JoinSettings, steps: Steps
) -> tuple[_HotSignatures, float]:
    """Sample the texts to detect hot signatures and estimate the total signature count."""

    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row_ids, sigs in _iter_signatures(batches, settings):
            yield pa.record_batch({"row": row_ids, "signature": sigs})

    sample = texts.sample(float(settings.sample_share), seed=0)
    sample = steps.store(sample.mapInArrow(emit_signatures, "row long, signature long"))
    most_frequent = (
        sample.groupBy("signature")
        .agg(count("*").alias("sightings"), F.min("row").alias("holder"))
        .filter(col("sightings") >= _HOT_SIGHTINGS)
        .orderBy(desc("sightings"))
        .limit(_MAX_HOT_SIGNATURES)
        .toArrow()
        .sort_by("signature")
    )
    hot_keys = _HotSignatures(
        most_frequent["signature"].to_numpy(), most_frequent["holder"].to_numpy()
    )
    return hot_keys, sample.count() / settings.sample_share


def _build_cells(texts: DataFrame, settings: JoinSettings, steps: Steps) -> DataFrame:
    """Return (`cell`, `row`) pairs such that any two rows with a common signature share a cell."""
    hot_keys, n_signatures = _sample_signatures(texts, settings, steps)
    n_shards = max(
        4 * shuffle_partitions(texts.sparkSession),
        math.ceil(n_signatures / _SIGNATURES_PER_SHARD),
    )

    def pack_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one row per shard per chunk, far cheaper to shuffle than one row per signature."""
        for row_ids, sigs in _iter_signatures(batches, settings):
            salted_keys = np.where(hot_keys.holds(sigs), row_ids, sigs).view(np.uint64)
            shards = (mix64(salted_keys) % n_shards).astype(
                np.min_scalar_type(n_shards)
            )
            order = np.argsort(shards, kind="stable")
            starts = np.flatnonzero(run_starts(shards[order]))
            offsets = np.append(starts, len(order))
            yield pa.record_batch(
                {
                    "shard": shards[order[starts]].astype(np.int64),
                    "rows": to_binary(row_ids[order], offsets),
                    "signed": to_binary(sigs[order], offsets),
                }
            )

    return (
        texts.mapInArrow(pack_by_shard, "shard long, rows binary, signed binary")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _build_shard_cells(shard, hot_keys), "cell long, row long"
        )
        .select("cell", explode(array("cell", "row")).alias("row"))
        .distinct()
    )


def _build_shard_cells(shard: pa.Table, hot_keys: _HotSignatures) -> pa.Table:
    """Assign rows to cells by each signature's minimum row id, or fixed representative if hot."""
    row_ids, sigs = (
        text_bytes(shard[name].combine_chunks())[0].view(np.int64)
        for name in ("rows", "signed")
    )
    order = np.argsort(sigs)
    row_ids, sigs = row_ids[order], sigs[order]
    starts = np.flatnonzero(run_starts(sigs))
    cells = np.repeat(
        np.minimum.reduceat(row_ids, starts), np.diff(starts, append=len(row_ids))
    )
    is_hot = hot_keys.holds(sigs)
    cells[is_hot] = hot_keys.holders[hot_keys.signatures.searchsorted(sigs[is_hot])]
    members = pa.table({"cell": cells, "row": row_ids}).filter(cells != row_ids)
    return members.group_by(["cell", "row"], use_threads=False).aggregate([])


def _block_count(condition: Column) -> Column:
    """Return an aggregate for the number of blocks needed by the members matching `condition`."""
    return ceil(F.sum(when(condition, col("load")).otherwise(0))).cast("int")


def _overlapping_tiles(members: DataFrame, cell_sizes: DataFrame) -> DataFrame:
    """Put each small cell in one tile, and hash-partition large cells twice so tiles overlap."""
    n_blocks = col("n_blocks")
    second_tile = when(n_blocks > 1, n_blocks + hash_bucket(n_blocks, "row", "cell"))
    return members.join(cell_sizes, "cell").select(
        "cell",
        explode(array_compact(array(hash_bucket(n_blocks, "row"), second_tile))).alias(
            "tile"
        ),
        lit(0).alias("side"),
        col("doc_id").alias("node"),
        "text",
    )


def _remaining_tiles(
    members: DataFrame, components: DataFrame, steps: Steps
) -> DataFrame:
    """Build tiles covering all member pairs in a cell except those within its largest component."""
    members = steps.store(
        members.join(components.toDF("doc_id", "node"), "doc_id", "left").withColumn(
            "node", coalesce("node", "doc_id")
        )
    )
    largest_components = steps.store(
        members.groupBy("cell", "node")
        .count()
        .groupBy("cell")
        .agg(max_by("node", "count").alias("largest"))
    )
    members = members.join(largest_components, "cell")
    is_outside = col("node") != col("largest")
    n_outside_blocks = col("apart")
    n_inside_blocks = col("joined")
    block_counts = steps.store(
        members.groupBy("cell")
        .agg(
            _block_count(is_outside).alias("apart"),
            _block_count(~is_outside).alias("joined"),
        )
        .filter(n_outside_blocks > 0)
    )
    block = when(is_outside, hash_bucket(n_outside_blocks, "row")).otherwise(
        n_outside_blocks + hash_bucket(n_inside_blocks, "row")
    )
    return (
        members.join(block_counts, "cell")
        .withColumn("side", block)
        .withColumn(
            "partner",
            explode_range(
                n_outside_blocks + when(is_outside, n_inside_blocks).otherwise(0)
            ),
        )
        .withColumn("tile", sort_array(array("side", "partner")))
    )


def _links(tiles: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return edges between similar nodes in each tile.

    Nodes are compared across a tile's two sides, or with each other if it has only one `side`.
    Edges point directly to the smallest reachable node, so connected components converges quickly.
    """

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        sides = tile["side"].to_numpy()
        if (sides == sides[0]).all():
            sides = np.arange(len(sides))
        sets = shingle_sets(tile["text"].combine_chunks(), settings.width)
        roots = merge_similar(sets, nodes, sides, settings.exact_threshold)
        return pa.table({"node": nodes, "other": roots}).filter(nodes != roots)

    return (
        tiles.select("cell", "tile", "side", "node", "text")
        .groupBy("cell", "tile")
        .applyInArrow(find_tile_edges, "node long, other long")
    )
