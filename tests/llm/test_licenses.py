import random
import re

import pytest

from tests.llm.corpus import documents, prose, collect_sorted, with_conflicting_columns
from tillhouse.llm.license_notices import BASE_PHRASES, NOTICES
from tillhouse.llm.licenses import Template, scan_licenses


def test_phrase_occurrences_match_brute_force(spark):
    rng = random.Random(4)
    templates = [*BASE_PHRASES, Template("echo", "[by by]"), Template("lone", "[nc]")]
    pieces = [
        "Under the",
        "MIT",
        "mit license",
        "apache license",
        "version 2",
        "CC",
        "by",
        "NC",
    ]
    pieces += ["cc by nc", "é", "\u212a", "MİT", "license\u00a0"]
    texts = [
        "".join(
            piece + rng.choice([" ", "-", ",\n", "_"])
            for piece in rng.choices(pieces, k=n)
        )
        for n in [*range(60), 30_000]
    ]
    results = collect_sorted(
        scan_licenses(documents(spark, enumerate(texts)), templates)
    )
    for text, (_, n_words, matches) in zip(texts, results, strict=True):
        lowercase_text = text.encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
        phrases = [template.words for template in templates]
        assert n_words == len(words)
        assert [tuple(match) for match in matches] == [
            (start, template_index, templates[template_index].label, 1.0)
            for start in range(len(words))
            for template_index, phrase in enumerate(phrases)
            if words[start : start + len(phrase)] == phrase
        ]


def test_notice_requires_key_phrases_but_allows_variation_between_them(spark):
    # The notices are altered on purpose.
    grant = "Permission is hereby granted, free of charge, to {} obtaining a copy of this software"
    rest = ' and associated documentation files (the "Software"), to deal in the Software {}'
    filler = prose(random.Random(5), 50_000)
    texts = [
        (grant + rest).format("any person", "without restriction"),
        f"{filler} "
        + (grant + rest).format("all the good people of Earth", "without restriction"),
        (grant + rest).format("any person", "only with our consent"),
        "This work is licensed under the GNU General Public License, version 3.",
        f"licensed under the GNU General Public License {filler} version 3",
    ]
    results = collect_sorted(scan_licenses(documents(spark, enumerate(texts)), NOTICES))
    assert [[match.label for match in row[2]] for row in results] == [
        *(["mit"], ["mit"], []),
        *(["gpl-3"], []),
    ]
    exact_match = results[0][2][0]
    fuzzy_match = results[1][2][0]
    assert (
        exact_match.score == 1 > fuzzy_match.score > 0.8 and fuzzy_match.start == 50_000
    )


def test_returns_one_result_per_row_for_edge_case_inputs(spark):
    rows = [
        (None, "cc by nc"),
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "nc by cc"),
        (4, "nc by cc"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "words", "matches", "n_words"
    )
    results = collect_sorted(scan_licenses(docs, BASE_PHRASES))
    assert [
        (doc_id, n_words, len(matches)) for doc_id, n_words, matches in results
    ] == [
        *((None, 3, 1), (1, 0, 0), (2, 0, 0)),
        *((3, 0, 0), (4, 3, 0), (4, 3, 0)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, []), NOTICES).count() == 0


def test_rejects_template_without_key_phrases():
    with pytest.raises(ValueError, match="key phrases"):
        Template("vague", "some rights reserved")
