import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    prose,
    reference_components,
    collect_sorted,
    with_conflicting_columns,
)
from tillhouse.llm import jaccard_join
from tillhouse.llm.batches import lengths_to_offsets
from tillhouse.llm.jaccard_join import (
    JoinSettings,
    jaccard_components,
    drop_near_duplicates,
)
from tillhouse.llm.partenum import signatures
from tillhouse.llm.shingles import ShingleSets


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def mutate_words(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = prose(rng, rng.randint(0, 1)).split()
    return " ".join(words)


def threshold_pair_signatures(threshold):
    """Return (pair ID, signature) sets for each side of 4,000 pairs just meeting the threshold."""
    rng, feature_sets = np.random.default_rng(19), []
    for union_size in rng.integers(1, 120, 4_000).tolist():
        features = rng.integers(0, 2**64, union_size, np.uint64)
        n_differing = int(union_size * (1 - threshold))
        n_left_only = int(rng.integers(0, n_differing + 1))
        feature_sets += [
            features[: union_size - n_differing + n_left_only],
            features[n_left_only:],
        ]
    offsets = lengths_to_offsets(
        np.array([len(feature_set) for feature_set in feature_sets])
    )
    set_ids, hashes = signatures(
        ShingleSets(np.concatenate(feature_sets), offsets), threshold
    )
    pair_ids, sides = np.divmod(set_ids, 2)
    return [set(zip(pair_ids[sides == side], hashes[sides == side])) for side in (0, 1)]


@pytest.mark.parametrize("threshold", ["1/2", "4/5", "9/10", "1"])
def test_sets_at_threshold_always_share_a_signature(threshold):
    left_entries, right_entries = threshold_pair_signatures(Fraction(threshold))
    assert {pair_id for pair_id, _ in left_entries & right_entries} == set(range(4_000))


@pytest.mark.parametrize("threshold", ["4/5", "9/10", "1"])
def test_signatures_of_unrelated_sets_rarely_collide(threshold):
    left_entries, _ = threshold_pair_signatures(Fraction(threshold))
    assert len({signature for _, signature in left_entries}) > 0.999 * len(left_entries)


@pytest.mark.parametrize(
    "settings",
    [
        JoinSettings(width=3, threshold=0.9),
        JoinSettings(width=5, threshold=0.8, block_rows=6, sample_share=0.5),
        JoinSettings(width=1, threshold=0.9, block_rows=2, sample_share=1),
    ],
)
def test_components_match_brute_force(spark, settings):
    rng = random.Random(20)
    texts = [prose(rng, length) for length in (3, 9, 12, 20, 40, 80, 160, 400)]
    texts += [mutate_words(rng, texts[5], rng.randint(0, 6)) for _ in range(70)]
    for _ in range(130):
        texts.append(
            mutate_words(rng, rng.choice(texts[:8] + texts[78:]), rng.randint(0, 3))
        )
    texts += [
        None,
        "",
        " \n",
        "a b",
        "A\tB ",
        "a\u00a0b",
        "É",
        "é",
        "x " * 9,
        "x " * 900,
    ]
    rng.shuffle(texts)
    shingle_sets = [shingles(text, settings.width) for text in texts]
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= settings.exact_threshold * len(a | b)
    ]
    component_ids = reference_components(range(len(texts)), edges)
    result_df = jaccard_components(documents(spark, enumerate(texts)), settings)
    assert collect_sorted(result_df) == [
        (n, len(shingle_sets[n]), component_ids[n]) for n in range(len(texts))
    ]


def test_large_duplicate_cluster_scales_linearly_with_bounded_tile_size(
    spark, monkeypatch
):
    rng = random.Random(21)
    tile_sizes = []
    original_links = jaccard_join._links
    base_text = prose(rng, 300)

    def record_tile_sizes(tiles, settings):
        tile_sizes.extend(
            row["count"] for row in tiles.groupBy("cell", "tile").count().collect()
        )
        return original_links(tiles, settings)

    monkeypatch.setattr(jaccard_join, "_links", record_tile_sizes)
    docs = documents(
        spark, [(n, mutate_words(rng, base_text, n % 2)) for n in range(1_500)]
    )
    assert collect_sorted(
        drop_near_duplicates(docs, JoinSettings(block_rows=20)).select("doc_id")
    ) == [(0,)]
    assert max(tile_sizes) < 60 and sum(tile_sizes) < 15 * 1_500


def test_handles_null_and_duplicate_ids_long_texts_and_extra_columns(spark):
    rng = random.Random(22)
    long_text = prose(rng, 400_000)
    rows = [
        (None, "same"),
        (1, "same"),
        (2, "same"),
        (2, "same"),
        (2, "other"),
        (3, "other"),
    ]
    rows += [
        (4, long_text),
        (5, mutate_words(rng, long_text, 500)),
        (6, long_text[: len(long_text) // 2]),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "row", "cell", "component_id"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted(deduped_df.select("doc_id", "component_id")) == [
        (n, "extra") for n in (None, 1, 4, 6)
    ]


def test_redelivered_documents_are_deduplicated(spark):
    expected = [
        (None, "a", "x"),
        (None, "a", "x"),
        (1, "a", "x"),
        (1, "b", "z"),
        (3, None, "x"),
    ]
    duplicates = [
        (1, "a", "y"),
        (1, "a", "x"),
        (2, "a", "x"),
        (2, "a", "x"),
        (3, None, "x"),
    ]
    docs = spark.createDataFrame(
        duplicates + expected, "doc_id long, text string, count string"
    )
    assert collect_sorted(drop_near_duplicates(docs.coalesce(2))) == expected


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, [])).collect() == []
