import random
from collections import defaultdict
from functools import cache
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, prose, collect_sorted, with_conflicting_columns
from tillhouse.llm import bin_completion
from tillhouse.llm.bin_completion import (
    assign_bins,
    best_fit_decreasing,
    bin_count_lower_bound,
)
from tillhouse.llm.packing import tokenize_and_split, pack_pieces
from tillhouse.llm.tokens import TextEncoder, read_tokenizer

BYTE_BPE_TOKENIZER = "byte_bpe_50k.json"
FRAGMENTS = [*" \n\t\r\x1c\x85\xa0\u2003\u3000", "  ", "the", "It", "'s", "'ll", "'"]
FRAGMENTS += [*"aZé1.,!中😀…", "<|endoftext|>"]


@cache
def encoders(name):
    definition = read_tokenizer(name)
    return TextEncoder(definition), Tokenizer.from_str(definition)


def optimal_bin_count(sizes, capacity):
    """Return the minimum number of bins, using dynamic programming over subsets."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(sizes)):
        candidates = []
        for index, size in enumerate(sizes):
            if subset >> index & 1:
                bins, load = best[subset ^ 1 << index]
                candidates.append(
                    (bins, load + size) if load + size <= capacity else (bins + 1, size)
                )
        best.append(min(candidates))
    return best[-1][0]


@pytest.mark.parametrize("name", [BYTE_BPE_TOKENIZER, "word_bpe_49k.json"])
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.text(max_size=20) | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        max_size=6,
    )
)
def test_token_ids_match_reference_tokenizer(name, texts):
    encoder, tokenizer = encoders(name)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:])[:-1]] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("cache_bytes", [0, 500, 1 << 20])
def test_token_ids_are_independent_of_cache_size(monkeypatch, cache_bytes):
    monkeypatch.setattr("tillhouse.llm.tokens._MAX_CACHE_BYTES", cache_bytes)
    encoder, tokenizer = encoders(BYTE_BPE_TOKENIZER)
    rng = random.Random(13)
    texts = [prose(rng, 30, language) for language in ["en", "de", "fr"] * 5]
    for text in [*texts, "", texts[-1], texts[0]]:
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_plain_unicode_words_skip_pre_tokenizer_and_match_reference(monkeypatch):
    encoder = TextEncoder(read_tokenizer(BYTE_BPE_TOKENIZER))
    tokenizer = encoders(BYTE_BPE_TOKENIZER)[1]
    texts = [f"a{char}s {char}the" for char in map(chr, range(0xA000))]
    ids, _ = encoder.encode(pa.array(texts))
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert ids.tolist() == [
        token_id for encoding in expected for token_id in encoding.ids
    ]

    monkeypatch.setattr(encoder, "_tokenizer", None)
    text = "Unseen Wörter λέξεις слова 词语"
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_small_instances_are_packed_optimally():
    rng, improved_count = np.random.default_rng(14), 0
    for trial in range(400):
        capacity = int(rng.integers(20, 60))
        low, high = (
            (1, capacity + 1) if trial % 4 == 0 else (capacity // 6, capacity // 2 + 2)
        )
        sizes = rng.integers(low, high, rng.integers(6, 12))
        loads = np.bincount(assign_bins(sizes, capacity), sizes)
        counts = np.bincount(sizes, minlength=capacity + 1)
        assert loads.max() <= capacity
        assert (
            bin_count_lower_bound(counts)
            <= len(loads)
            == optimal_bin_count(sizes.tolist(), capacity)
        )
        improved_count += len(loads) < len(best_fit_decreasing(counts))
    assert improved_count >= 10


def test_large_instance_beats_best_fit_within_search_budget():
    sizes = np.random.default_rng(15).integers(100, 500, 3_000)
    counts = np.bincount(sizes, minlength=1025)
    loads = np.bincount(assign_bins(sizes, 1024, spare_fillings=0), sizes)
    assert loads.max() <= 1024
    assert (
        len(loads)
        <= 1.003 * bin_count_lower_bound(counts)
        < len(best_fit_decreasing(counts))
    )


def test_backtracking_does_not_recompute_bin_completions(monkeypatch):
    is_dominated_spy = Mock(wraps=bin_completion._is_dominated)
    monkeypatch.setattr(bin_completion, "_is_dominated", is_dominated_spy)
    assert assign_bins(np.arange(150, 300), 1024).max() + 1 == 33
    assert is_dominated_spy.call_count < 11_000


def test_each_shard_is_packed_in_separate_partition(spark):
    pieces_df = spark.range(600, numPartitions=2).selectExpr(
        "id AS doc_id",
        "0 AS piece",
        "0L AS start",
        "1L AS length",
        "X'02000000' AS ids",
    )
    packed_df = pack_pieces(pieces_df, capacity=600, shard_pieces=50)
    assignments = collect_sorted(
        packed_df.selectExpr("spark_partition_id()", "sequence_id")
    )
    assert (
        len(set(assignments))
        == len({partition_id for partition_id, _ in assignments})
        == 12
    )


def test_packed_sequences_are_contiguous_and_preserve_document_tokens(spark):
    rng = random.Random(16)
    texts = [prose(rng, rng.randint(1, 60), "de") for _ in range(300)]
    texts += [None, "", " the" * 63, " the" * 64, " the" * 127, prose(rng, 30_000)]
    rows = [*enumerate(texts), (None, "no id"), *[(-1, "a repeated row")] * 150]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "ids", "length", "shard", "offset"
    )
    pieces_df = tokenize_and_split(
        docs_df, read_tokenizer(BYTE_BPE_TOKENIZER), capacity=64, end_id=2
    )
    packed_rows = collect_sorted(pack_pieces(pieces_df, capacity=64, shard_pieces=150))

    actual = defaultdict(list)
    expected = defaultdict(list)
    sequences = defaultdict(list)
    for doc_id, piece, start, length, ids, sequence_id, offset in packed_rows:
        assert doc_id == -1 or start == len(actual[doc_id])
        assert len(ids) == 4 * length and (piece == 0 or length == 64)
        actual[doc_id] += np.frombuffer(ids, "<u4").tolist()
        sequences[sequence_id] += range(offset, offset + length)
    for doc_id, text in rows:
        expected[doc_id] += [*encoders(BYTE_BPE_TOKENIZER)[1].encode(text or "").ids, 2]
    assert actual == expected
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in sequences.values()
    )
    assert max(map(len, sequences.values())) == 64
    assert len(sequences) <= sum(map(len, expected.values())) / 64 + 8


def test_empty_input_returns_no_rows(spark):
    pieces_df = tokenize_and_split(
        documents(spark, []), read_tokenizer(BYTE_BPE_TOKENIZER), 64, 2
    )
    assert pack_pieces(pieces_df, 64).collect() == []
