"""Encode full texts as token ids inside Spark tasks."""

import codecs
import json
import os
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tillhouse.llm.batches import (
    lengths_to_offsets,
    parent_indices,
    text_bytes,
    to_binary,
)

ID_TYPE = np.dtype("<u4")
_MAX_CACHE_BYTES = 16 << 20
_WORDS_PER_CALL = 1024
# BPE merges are more expensive in longer strings because they share a single heap.
_WORDS_PER_STRING = 16
# Words the byte-level pre-tokenizer never splits, limited to letters in every Unicode version.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ȟΑ-ΡΣ-ώЀ-џ一-龥]*$"
# This byte never occurs in valid UTF-8.
_SEPARATOR = 0xFF


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a `tokenizers` definition to send to tasks from `folder` (default: $TOKENIZER_DIR)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class TextEncoder:
    """Faster encoder with the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    Byte-level BPE never merges across word boundaries, and most words in a corpus are repeats, so
    each distinct word is encoded once and cached. Other tokenizers fall back to full-text encoding.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if isinstance(self._tokenizer.model, BPE):
            # The internal cache outlives the model, so a reused worker would leak one per task.
            self._tokenizer.model._resize_cache(0)
        config = json.loads(tokenizer_json)
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._token_bytes = (
            _token_bytes(config) if _splits_on_word_boundaries(config) else None
        )
        self._merger = (
            Tokenizer(self._tokenizer.model)
            if _supports_bulk_encoding(config)
            else None
        )
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and each text's offset into it."""
        if self._token_bytes is None:
            encoded = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encoded), ID_TYPE
            )
            return ids, lengths_to_offsets(np.fromiter(map(len, encoded), np.int64))

        data, text_offsets = text_bytes(texts)
        is_boundary = np.append(_word_boundary_mask(data), True)
        for token in self._added_tokens:
            # An added token may span several words, so don't split texts that contain one.
            has_token = pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
            if has_token.any():
                is_boundary[:-1] &= ~has_token[parent_indices(text_offsets)]
        is_boundary[text_offsets] = True
        splits = np.flatnonzero(is_boundary)
        words = to_binary(data, splits).dictionary_encode()
        ids, offsets = text_bytes(self._ids_of(words.dictionary).take(words.indices))
        return (
            ids.view(ID_TYPE),
            offsets[np.searchsorted(splits, text_offsets)] // ID_TYPE.itemsize,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._words = self._ids = pa.array([], pa.binary())
        # Use the cached words as the probe side to avoid building a hash table of the whole cache.
        match_idx = pc.index_in(self._words, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[match_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            match_idx.is_valid()
        )
        is_miss = cache_idx < 0
        new_words = words.filter(is_miss)
        cache_idx[is_miss] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        return self._ids.take(cache_idx)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        if self._merger is None:
            return self._split_and_merge(words)
        is_plain = pc.match_substring_regex(words.cast(pa.string()), _PLAIN_WORD)
        plain_idx = pc.indices_nonzero(is_plain)
        other_idx = pc.indices_nonzero(pc.invert(is_plain))
        ids = [
            self._merge(words.take(plain_idx)),
            self._split_and_merge(words.take(other_idx)),
        ]
        return pa.concat_arrays(ids).take(
            pc.sort_indices(pa.concat_arrays([plain_idx, other_idx]))
        )

    def _merge(self, words: pa.Array) -> pa.Array:
        """Encode words that need no pre-tokenization, several per string to reduce overhead."""
        data, offsets = text_bytes(words)
        delimited = np.insert(data, offsets[1:], _SEPARATOR).tobytes()
        charmap = _byte_characters()
        text, _ = codecs.charmap_decode(delimited, "strict", charmap)
        splits = (offsets + np.arange(len(offsets)))[::_WORDS_PER_STRING].tolist()
        strings = [text[start:end] for start, end in pairwise([*splits, len(text)])]
        batch_size = _WORDS_PER_CALL // _WORDS_PER_STRING
        encoded = (
            encoding.ids
            for i in range(0, len(strings), batch_size)
            for encoding in self._merger.encode_batch_fast(strings[i : i + batch_size])
        )
        ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
        return self._by_word(
            ids[ids != self._merger.token_to_id(charmap[_SEPARATOR])], words
        )

    def _split_and_merge(self, words: pa.Array) -> pa.Array:
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encoded = (
            self._tokenizer.encode_batch_fast(
                [strings[i : i + _WORDS_PER_CALL]],
                is_pretokenized=True,
                add_special_tokens=False,
            )[0].ids
            for i in range(0, len(strings), _WORDS_PER_CALL)
        )
        return self._by_word(np.fromiter(chain.from_iterable(encoded), ID_TYPE), words)

    def _by_word(self, ids: np.ndarray, words: pa.Array) -> pa.Array:
        _, word_offsets = text_bytes(words)
        return to_binary(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets),
        )


def _splits_on_word_boundaries(config: dict) -> bool:
    """Return whether the tokenizer splits on word boundaries and its tokens reproduce the text."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in config["model"]
        and not config["model"].get("end_of_word_suffix")
        and not any(
            token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
        )
    )


def _supports_bulk_encoding(config: dict) -> bool:
    """Return whether plain words encode to the same ids individually and joined by separators."""
    model = config["model"]
    separator = _byte_characters()[_SEPARATOR]
    added_tokens = pa.array(
        [token["content"] for token in config["added_tokens"]], pa.string()
    )
    return (
        _splits_on_word_boundaries(config)
        and not any(
            map(model.get, ("ignore_merges", "dropout", "continuing_subword_prefix"))
        )
        and [token for token in model["vocab"] if separator in token] == [separator]
        and not pc.match_substring_regex(added_tokens, _PLAIN_WORD).true_count
    )


def _byte_characters() -> str:
    """Return the byte-to-character mapping used by byte-level vocabularies."""
    unprintable = [*range(33), *range(127, 161), 173]
    remapped = {byte: 256 + i for i, byte in enumerate(unprintable)}
    return "".join(chr(remapped.get(byte, byte)) for byte in range(256))


def _token_bytes(config: dict) -> np.ndarray:
    """Return each token's byte length by id. Byte-level tokens use one character per byte."""
    lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that immediately follow a guaranteed word boundary.

    A boundary is guaranteed between an ASCII letter and a following ASCII non-letter, and before a
    space that is not preceded by whitespace.
    """
    is_letter = ((data | 0x20) - ord("a")) < 26
    # Non-ASCII whitespace is two bytes starting with C2, or three bytes starting with E1 to E3.
    maybe_space = data <= ord(" ")
    maybe_space[1:] |= data[:-1] == 0xC2
    maybe_space[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[1:] |= ~maybe_space[:-1] & (data[1:] == ord(" "))
    return is_boundary
