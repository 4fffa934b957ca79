"""Licence detection with a positional index of rare words, using only built-in DataFrame functions.

The first pass computes the document frequency of each template word. Each template is then indexed
by its anchors: the words in its first key phrase with the highest inverse document frequency (IDF).
The second pass looks up the anchors in each document, intersects each template's postings to get
candidate positions, and verifies the key phrases at those positions. No text is shuffled.
"""

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_contains,
    array_intersect,
    array_join,
    col,
    concat,
    explode,
    flatten,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from tillhouse.llm.columns import bind, complex_literal, lower_ascii, text_or_empty

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NUM_ANCHORS = 2
_POSTINGS_TYPE = "map<string, array<struct<template: int, offset: int>>>"
_TEMPLATES_TYPE = """array<struct<
    label: string, length: int, weights: array<struct<word: string, share: double>>,
    phrases: array<struct<offset: int, words: array<string>>>>>"""


@dataclass(frozen=True)
class Template:
    """A licence notice. Phrases in [brackets] are required; other words only affect the score."""

    label: str
    notice: str

    def __post_init__(self) -> None:
        if not self.key_phrases or not all(words for _, words in self.key_phrases):
            raise ValueError(
                f"The template of {self.label} needs key phrases in brackets."
            )

    @property
    def words(self) -> list[str]:
        return _tokenize(self.notice)

    @property
    def key_phrases(self) -> list[tuple[int, list[str]]]:
        """The required phrases as (word offset, words) pairs."""
        return [
            (len(_tokenize(self.notice[: match.start()])), _tokenize(match[0]))
            for match in re.finditer(r"\[[^]]*]", self.notice)
        ]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template],
    min_score: float = 0.5,
    slop: int = 8,
) -> DataFrame:
    """Find all occurrences of the licence templates in each document.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A template
    matches when its first key phrase appears verbatim, every other key phrase is within `slop`
    words of its expected position, and the surrounding words cover at least `min_score` of the
    template's IDF weight.

    Only `doc_id` and `text` are read. Returns `doc_id`, `n_words` and `matches` for every input
    row, including those with duplicate or null ids. Each match contains `start` (the zero-based
    word offset of the first key phrase), the `template` index, its `label` and a `score` from 0 to
    1. Matches are sorted by those fields and may overlap. Null or empty texts have no words or
    matches. Empty input returns no rows.
    """
    if not templates:
        raise ValueError("There must be at least one template.")
    words = regexp_extract_all(lower_ascii(text_or_empty("text")), lit(_WORD), 0)
    tokenized = docs.select("doc_id", words.alias("words"))
    idf = _inverse_document_frequencies(
        tokenized, {w for t in templates for w in t.words}
    )
    metadata = complex_literal(
        [_build_template_metadata(template, idf) for template in templates],
        _TEMPLATES_TYPE,
    )

    def score_candidate(candidate: Column) -> Column:
        template_id = pmod(candidate, len(templates)).cast("int")
        start = floor(candidate / len(templates))
        score = bind(
            metadata[template_id], lambda t: _score_match(col("words"), start, t, slop)
        )
        return struct(
            start.alias("start"),
            template_id.alias("template"),
            metadata[template_id]["label"].alias("label"),
            score.alias("score"),
        )

    candidates = sort_array(_find_candidate_positions(col("words"), templates, idf))
    matches = F.filter(
        transform(candidates, score_candidate),
        lambda match: match["score"] >= min_score,
    )
    return tokenized.select(
        "doc_id", size("words").cast("long").alias("n_words"), matches.alias("matches")
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(
        _WORD, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def _inverse_document_frequencies(
    tokenized: DataFrame, vocabulary: set[str]
) -> dict[str, float]:
    """Compute IDF over all documents. The result size is bounded by the template vocabulary."""
    matched_words = array_intersect(
        "words", complex_literal(sorted(vocabulary), "array<string>")
    )
    # Append an empty-string sentinel to count the documents in the same aggregation.
    exploded = tokenized.select(explode(array_append(matched_words, "")).alias("word"))
    doc_counts = dict(exploded.groupBy("word").count().collect())
    return {
        word: 1 + math.log((1 + doc_counts.get("", 0)) / (1 + doc_counts.get(word, 0)))
        for word in vocabulary
    }


def _build_template_metadata(template: Template, idf: Mapping[str, float]) -> dict:
    unique_words = sorted(set(template.words))
    total_idf = sum(idf[word] for word in unique_words)
    return {
        "label": template.label,
        "length": len(template.words),
        "weights": [
            {"word": word, "share": idf[word] / total_idf} for word in unique_words
        ],
        "phrases": [
            {"offset": offset, "words": words} for offset, words in template.key_phrases
        ],
    }


def _build_postings(
    templates: Sequence[Template], idf: Mapping[str, float], rank: int
) -> dict:
    """Index each template by the `rank`-th rarest word of its first key phrase."""
    postings: dict[str, list[dict]] = {}
    for template_id, template in enumerate(templates):
        _, phrase = template.key_phrases[0]
        ranked_words = sorted(enumerate(phrase), key=lambda entry: -idf[entry[1]])
        offset, word = ranked_words[min(rank, len(phrase) - 1)]
        postings.setdefault(word, []).append(
            {"template": template_id, "offset": offset}
        )
    return postings


def _find_candidate_positions(
    words: Column, templates: Sequence[Template], idf: Mapping[str, float]
) -> Column:
    """Find positions where all of a template's anchor words occur at their expected offsets.

    Candidates are encoded as start * len(templates) + template so Spark can intersect them by hash.
    """
    indexes = [_build_postings(templates, idf, rank) for rank in range(_NUM_ANCHORS)]
    anchors = sorted(set().union(*indexes))

    def lookup_candidates(hits: Column, index: dict) -> Column:
        def encode_candidates(hit: Column) -> Column:
            return transform(
                try_element_at(complex_literal(index, _POSTINGS_TYPE), words[hit]),
                lambda posting: (hit - posting["offset"]).cast("long") * len(templates)
                + posting["template"],
            )

        return flatten(array_compact(transform(hits, encode_candidates)))

    candidates = bind(
        array_compact(
            transform(words, lambda word, pos: when(word.isin(anchors), pos))
        ),
        lambda hits: reduce(
            array_intersect, [lookup_candidates(hits, index) for index in indexes]
        ),
    )
    return F.filter(candidates, lambda candidate: candidate >= 0)


def _score_match(words: Column, start: Column, template: Column, slop: int) -> Column:
    """Return IDF-weighted template coverage near `start`, or null if any key phrase is missing."""
    first_phrase = template["phrases"][0]
    template_start = start - first_phrase["offset"]

    def get_context(offset: Column, length: Column) -> Column:
        lower = greatest(offset - slop, lit(0))
        return F.slice(
            words, (lower + 1).cast("int"), (offset + length + slop - lower).cast("int")
        )

    def join_and_pad(phrase: Column) -> Column:
        return concat(lit(" "), array_join(phrase, " "), lit(" "))

    def contains_phrase(phrase: Column) -> Column:
        context = get_context(template_start + phrase["offset"], size(phrase["words"]))
        return join_and_pad(context).contains(join_and_pad(phrase["words"]))

    def compute_coverage(context: Column) -> Column:
        matched = F.filter(
            template["weights"], lambda w: array_contains(context, w["word"])
        )
        return F.round(aggregate(matched, lit(0.0), lambda acc, w: acc + w["share"]), 6)

    first_phrase_matches = (
        F.slice(words, (start + 1).cast("int"), size(first_phrase["words"]))
        == first_phrase["words"]
    )
    return when(
        first_phrase_matches & forall(template["phrases"], contains_phrase),
        bind(get_context(template_start, template["length"]), compute_coverage),
    )
