import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    documents,
    sort_rows,
    prose,
    collect_sorted,
    with_conflicting_columns,
)
from tillhouse.llm.exact_dedup import content_chunks, find_exact_duplicates


def reference_exact_dedup(rows):
    normalized = [
        (doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", text or "")) for doc_id, text in rows
    ]
    for doc_id, text in normalized:
        group = [other_id for other_id, other_text in normalized if other_text == text]
        keep_id = min(
            (other_id for other_id in group if other_id is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield doc_id, keep_id, len(group), doc_id == keep_id, digest


@pytest.mark.parametrize("fingerprint_bits", [64, 1])
def test_groups_match_brute_force_even_if_fingerprints_collide(spark, fingerprint_bits):
    rng = random.Random(1)
    long_text = prose(rng, 40_000)
    first = prose(rng, 900)
    second = prose(rng, 900)
    texts = [
        *(long_text, long_text.replace(" ", " \t\n"), long_text + "x", "x" + long_text),
        *(f"{first}. {second}. ", f"{second}. {first}. ", first, first.upper()),
        *(
            None,
            "",
            " ",
            "\n\n",
            "a b",
            "a\x0bb",
            "a\u00a0b",
            " a b",
            "a  b",
            "a b\r\n",
            "a b ",
        ),
        *("z" * 70_000, "z" * 70_000, "z" * 70_001, "...", "😀" * 300, *"abcdefg"),
    ]
    rows = [
        *enumerate(texts),
        (0, long_text),
        (6, second),
        (None, "a b"),
        (None, "alone"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "chunk", "kept", "position", "recipe"
    )
    result_df = find_exact_duplicates(docs, fingerprint_bits).drop("n_chunks")
    assert collect_sorted(result_df) == sort_rows(reference_exact_dedup(rows))


def test_chunking_is_lossless_and_stable_under_edits(spark):
    text = prose(random.Random(2), 20_000)
    texts = [text, "New start " + text, "y" * 100_000, ""]
    chunks_df = documents(spark, enumerate(texts)).select(
        "doc_id", content_chunks(col("text"))
    )
    chunks = [row[1] for row in collect_sorted(chunks_df)]
    assert ["".join(doc_chunks) for doc_chunks in chunks] == texts
    assert len(chunks[0]) > 50 and len(set(chunks[0]) - set(chunks[1])) <= 2
    assert max(len(chunk) for doc_chunks in chunks for chunk in doc_chunks) <= 16_384


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
