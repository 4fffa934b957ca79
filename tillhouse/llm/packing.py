"""Best-fit packing of tokenized documents into fixed-length training sequences.

Only documents longer than the sequence length are split, so all others keep their full context
(Ding et al., "Fewer Truncations Improve Language Modeling", 2024). Full-length pieces are already
complete sequences and are never shuffled. The rest are hash-partitioned into bounded-size shards,
and each shard is packed using bin completion.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from tillhouse.llm.batches import (
    lengths_to_offsets,
    parent_indices,
    release_memory,
    to_binary,
    iter_slices,
)
from tillhouse.llm.bin_completion import assign_bins
from tillhouse.llm.columns import hash_bucket, text_or_empty
from tillhouse.llm.tokens import TextEncoder
from tillhouse.sources.files import materialize

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_MAX_SLICE_BYTES = 4 << 20


def tokenize_and_split(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize `text` with the `tokenizer` definition, append `end_id`, and split long documents.

    Returns `doc_id`, `piece` (zero-based index), `start` (token offset in the document), `length`
    and `ids` (little-endian uint32 token ids). Every piece after a document's first has exactly
    `capacity` tokens. A null or empty text produces one piece containing only `end_id`. Rows are
    processed independently, including those with duplicate or null ids. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("The capacity must be at least 1.")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer)
        for batch in batches:
            for chunk in iter_slices(batch["text"], _MAX_SLICE_BYTES):
                token_ids, offsets = encoder.encode(batch["text"][chunk])
                doc_lengths = np.diff(offsets) + 1
                piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
                doc_indices = parent_indices(piece_offsets)
                piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
                ends = (
                    (doc_lengths[doc_indices] - 1) % capacity
                    + 1
                    + piece_indices * capacity
                )
                lengths = np.minimum(ends, capacity)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk].take(doc_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": ends - lengths,
                        "length": lengths,
                        "ids": to_binary(
                            np.insert(token_ids, offsets[1:], end_id),
                            lengths_to_offsets(lengths),
                        ),
                    }
                )
        del encoder
        release_memory()

    texts = docs.select(col("doc_id").cast("long"), text_or_empty("text").alias("text"))
    return texts.mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = 25_000
) -> DataFrame:
    """Assign a `sequence_id` and an `offset` to each piece from `tokenize_and_split`.

    Pieces are laid out contiguously from offset 0, and no sequence exceeds `capacity`. Within a
    sequence, pieces are sorted by descending length, with ties in input order. Each task packs
    about `shard_pieces` pieces; larger shards waste slightly less space. Empty input returns no
    rows.
    """
    columns = ["doc_id", "piece", "start", "length", "ids"]
    # Materialize to keep the generated ids stable. Each sequence uses the id of its first piece.
    indexed_pieces = materialize(
        pieces.select(*columns, monotonically_increasing_id().alias("sequence_id"))
    )
    full_pieces = indexed_pieces.filter(col("length") == capacity).withColumn(
        "offset", lit(0).cast("long")
    )
    partial_pieces = indexed_pieces.filter(col("length") < capacity)
    n_shards = max(1, math.ceil(partial_pieces.count() / shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        row_ids = shard["sequence_id"].to_numpy()
        lengths = shard["length"].to_numpy()
        length_order = np.lexsort((row_ids, -lengths))
        bins = assign_bins(lengths[length_order], capacity)
        bin_order = np.argsort(bins, kind="stable")
        order = length_order[bin_order]
        bin_starts = np.searchsorted(bins[bin_order], bins[bin_order])
        starts = lengths_to_offsets(lengths[order])[:-1]
        sequence_ids = np.empty_like(row_ids)
        offsets = np.empty_like(lengths)
        sequence_ids[order], offsets[order] = (
            row_ids[order][bin_starts],
            starts - starts[bin_starts],
        )
        return pa.table(
            [*shard.select(columns).columns, sequence_ids, offsets], output_columns
        )

    output_columns = full_pieces.columns
    sharded = partial_pieces.withColumn(
        "shard", hash_bucket(lit(n_shards), "sequence_id")
    )
    # Use one task per shard. Partitioning by hash or size would pack several shards serially.
    sharded = sharded.repartitionById(n_shards, "shard")
    return full_pieces.union(
        sharded.groupBy("shard").applyInArrow(pack_shard, full_pieces.schema)
    )
