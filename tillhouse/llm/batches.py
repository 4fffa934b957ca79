"""Vectorised views of the texts in one Arrow batch, for operators that use numpy in their tasks.

Ragged data is held as one flat array and `offsets`: item i is `flat[offsets[i]:offsets[i + 1]]`.
"""

import ctypes
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays take some tens of bytes for each byte of text, so this bounds a task's memory.
MAX_SLICE_BYTES = 2 << 20


class EncodedWords(NamedTuple):
    """The words of some texts, in order, as `codes` into a `vocabulary` of the distinct ones."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def iter_slices(texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES) -> Iterator[slice]:
    """Consecutive runs of whole texts, each within `max_bytes` unless it is a single text.

    After a batch of more than that, the memory that its windows have freed is released.
    """
    _, offsets = text_bytes(texts)
    start = 0
    while start < len(texts):
        fitting = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        end = max(fitting, start + 1)
        yield slice(start, end)
        start = end
    if offsets[-1] > max_bytes:
        release_memory()


def release_memory() -> None:
    """Hand freed memory back to the system.

    Arrow and the C library each keep theirs for later. A worker outlives its task, so it would
    hold both shares all through later stages that need the executor's memory for the JVM.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(
        c_library := ctypes.CDLL(None), "malloc_trim"
    ):
        c_library.malloc_trim(0)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings, without a copy, and their offsets."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = texts.cast(pa.large_binary())
    _, offset_buffer, data = wide.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Each item's raw bytes as one binary value."""
    byte_offsets = (offsets * flat.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(flat)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Each row of a matrix as one list value."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def split_words(texts: pa.Array) -> EncodedWords:
    """Split at runs of ASCII white space."""
    return encode_pieces(pc.ascii_split_whitespace(texts))


def count_words(texts: pa.Array) -> np.ndarray:
    """How many words `split_words` would find in each text."""
    data, offsets = text_bytes(texts)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    may_start = np.append(True, ~in_word)
    may_start[offsets] = True
    return segment_sums(in_word & may_start[:-1], offsets, np.int64)


def encode_pieces(pieces: pa.ListArray) -> EncodedWords:
    """Dictionary-encode lists of strings, leaving out the empty strings."""
    flat = pieces.flatten()
    filled = pc.binary_length(flat).to_numpy() > 0
    encoded = flat.dictionary_encode()
    bounds = lengths_to_offsets(pieces.value_lengths().to_numpy())
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy()[filled],
        lengths_to_offsets(filled)[bounds],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element of the flat array, the item that it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """`arange(start, start + length)` for each pair, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    flat: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """The sum of each item's elements; 0 for an empty item."""
    sums = np.zeros(len(offsets) - 1, dtype)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(flat, offsets[:-1][filled], dtype=dtype)
    return sums


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Whether each row of the sorted keys differs from the row before it."""
    starts = np.ones(len(keys[0]), bool)
    starts[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return starts


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit values: the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
