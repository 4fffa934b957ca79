"""A fastText-style toxicity classifier on bag-of-subwords features.

Each text is represented by the mean of its character n-gram embeddings and classified by a linear
softmax layer. The embeddings and output layer are trained jointly (Joulin et al., "Bag of Tricks
for Efficient Text Classification", 2017). The model generalises to unseen misspellings, which share
most of their n-grams with the original word and so have a similar embedding.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tillhouse.llm.batches import (
    segment_sums,
    lengths_to_offsets,
    parent_indices,
    split_words,
    text_bytes,
    iter_slices,
)
from tillhouse.llm.columns import text_or_empty
from tillhouse.llm.softmax import Adam, balanced_errors, softmax
from tillhouse.llm.training_sample import sample_labelled

_NGRAM_SIZES = range(3, 7)
_BUCKET_BITS = 22
_CLASSES = (0, 1)
# Pad every average with zero vectors (about ten words' worth) so that no single word dominates.
_NEUTRAL_NGRAMS = 200
# Scale up the averages, since an insult accounts for only a few n-grams per thousand.
_SCALE = 1000
# Smoothing pseudocount per n-gram, split in proportion to class size, to downweight rare n-grams.
_PRIOR_COUNT = 40


@dataclass(frozen=True)
class ToxicityModel:
    """Model weights. `embeddings` has one row per hash in `buckets`; other n-grams map to zero."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 (toxic) for each text."""
        bucket_index = _build_bucket_index(self.buckets)
        scores = np.zeros(len(texts))
        for batch in iter_slices(texts):
            bags = _Bags.of(texts[batch]).restricted(bucket_index)
            scores[batch] = softmax(self.logits(bags))[:, 1]
        return scores

    def logits(self, bags: "_Bags") -> np.ndarray:
        # Averaging commutes with the linear layer, so project first and average only two columns.
        return bags.average(self.embeddings @ self.output) + self.bias


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 3_000,
    max_sample_bytes: int = 24 << 20,
    n_subwords: int = 20_000,
    embedding_dim: int = 16,
    epochs: int = 50,
) -> ToxicityModel:
    """Train on the `docs` (`doc_id`, `text`) labelled 0 or 1 in `labels` (`doc_id`, `label`).

    Samples untruncated texts, up to `rows_per_class` per class and `max_sample_bytes` in total.
    Classes are weighted equally. Only the `n_subwords` most discriminative n-grams get embeddings,
    and the more discriminative ones get higher learning rates, which limits overfitting to rare
    words. Null and other labels are ignored; with no training examples every score is 0.5.
    """
    texts, classes = sample_labelled(
        docs, labels, _CLASSES, rows_per_class, max_sample_bytes
    )
    batches = list(iter_slices(texts))
    ngram_counts = np.zeros((len(_CLASSES), 1 << _BUCKET_BITS), np.float32)
    for batch in batches:
        _Bags.of(texts[batch]).count_into(ngram_counts, classes[batch])
    buckets, importance = _select_top_features(ngram_counts, n_subwords)
    bucket_index = _build_bucket_index(buckets)
    bags = [_Bags.of(texts[batch]).restricted(bucket_index) for batch in batches]

    model = ToxicityModel(
        buckets,
        np.zeros((len(buckets), embedding_dim)),
        np.random.default_rng(0).normal(
            0, (2 * embedding_dim) ** -0.5, (embedding_dim, len(_CLASSES))
        ),
        np.zeros(len(_CLASSES)),
    )
    learning_rates = [0.1 * importance[:, None] ** 4, 0.01, 0.1]
    optimiser = Adam([model.embeddings, model.output, model.bias], learning_rates)
    for _ in range(epochs if batches else 0):
        errors = balanced_errors(
            np.vstack([model.logits(bag) for bag in bags]), classes
        )
        ngram_grads = sum(
            bag.spread(errors[batch], len(buckets)) for bag, batch in zip(bags, batches)
        )
        optimiser.step(
            [
                ngram_grads @ model.output.T,
                model.embeddings.T @ ngram_grads,
                errors.sum(axis=0),
            ]
        )
    return model


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that the full text is toxic. Null or empty text uses only the bias.

    Rows are scored independently and no other column is read.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts))

    return score(text_or_empty(text))


class _Bags(NamedTuple):
    """Texts as word ids (`words`), with each distinct word's n-grams as (`gram_words`, `grams`)."""

    words: np.ndarray
    offsets: np.ndarray
    n_distinct: int
    gram_words: np.ndarray
    grams: np.ndarray
    gram_weights: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Bags":
        tokens = split_words(texts)
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(tokens.vocabulary), r"^\pP+|\pP+$", ""
        )
        encoded = normalized.dictionary_encode()
        words = encoded.indices.to_numpy()[tokens.codes]
        n_distinct = len(encoded.dictionary)
        gram_words, grams = _hash_ngrams(encoded.dictionary)
        n_grams = segment_sums(
            np.bincount(gram_words, minlength=n_distinct)[words], tokens.offsets
        )
        weights = _SCALE / (n_grams + _NEUTRAL_NGRAMS)
        return cls(words, tokens.offsets, n_distinct, gram_words, grams, weights)

    def restricted(self, bucket_index: np.ndarray) -> "_Bags":
        """Map n-grams to embedding row indices, dropping out-of-vocabulary n-grams."""
        grams = bucket_index[self.grams]
        gram_words = self.gram_words[grams >= 0]
        has_ngrams = np.bincount(gram_words, minlength=self.n_distinct)[self.words] > 0
        return self._replace(
            words=self.words[has_ngrams],
            offsets=lengths_to_offsets(has_ngrams)[self.offsets],
            gram_words=gram_words,
            grams=grams[grams >= 0],
        )

    def count_into(self, ngram_counts: np.ndarray, classes: np.ndarray) -> None:
        """Accumulate per-class n-gram counts in place, counting each word once per text."""
        text_ids, word_ids = np.divmod(
            np.unique(parent_indices(self.offsets) << 32 | self.words), 1 << 32
        )
        for class_index, counts in enumerate(ngram_counts):
            doc_freq = np.bincount(
                word_ids[classes[text_ids] == class_index], minlength=self.n_distinct
            )
            np.add.at(
                counts, self.grams, doc_freq[self.gram_words].astype(counts.dtype)
            )

    def average(self, vectors: np.ndarray) -> np.ndarray:
        """Mean-pool the rows of `vectors` over each text's n-grams."""
        word_sums = (
            np.bincount(self.gram_words, v[self.grams], self.n_distinct)
            for v in vectors.T
        )
        text_sums = np.column_stack(
            [segment_sums(v[self.words], self.offsets) for v in word_sums]
        )
        return text_sums * self.gram_weights[:, None]

    def spread(self, text_grads: np.ndarray, n_rows: int) -> np.ndarray:
        """Backpropagate gradients from texts to n-grams (the transpose of `average`)."""
        token_grads = np.repeat(
            text_grads.T * self.gram_weights, np.diff(self.offsets), axis=1
        )
        word_grads = (
            np.bincount(self.words, column, self.n_distinct) for column in token_grads
        )
        return np.column_stack(
            [
                np.bincount(self.grams, column[self.gram_words], n_rows)
                for column in word_grads
            ]
        )


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of every character n-gram of `<word>`."""
    padded = pc.binary_join_element_wise("<", words.cast(pa.string()), ">", "")
    code_points = np.frombuffer(
        text_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    word_ids = parent_indices(offsets)
    remaining = offsets[1:][word_ids] - np.arange(len(code_points))
    hashes = np.zeros(len(code_points), np.uint64)
    gram_words, buckets = [], []
    for size in range(1, _NGRAM_SIZES.stop):
        hashes = (hashes + np.roll(code_points, 1 - size)) * np.uint64(
            0x9E3779B97F4A7C15
        )
        if size in _NGRAM_SIZES:
            in_bounds = remaining >= size
            gram_words.append(word_ids[in_bounds])
            buckets.append((hashes[in_bounds] >> (64 - _BUCKET_BITS)).view(np.int64))
    return np.concatenate(gram_words), np.concatenate(buckets)


def _select_top_features(
    ngram_counts: np.ndarray, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top buckets and their absolute smoothed class log ratios, scaled to a max of 1."""
    observed = np.flatnonzero(ngram_counts.any(axis=0))
    totals = ngram_counts.sum(axis=1, keepdims=True, dtype=np.float64) + 1
    log_clean, log_toxic = np.log(
        ngram_counts[:, observed] * (totals.sum() / totals) + _PRIOR_COUNT
    )
    log_ratios = np.abs(log_toxic - log_clean)
    top_indices = np.argsort(-log_ratios, kind="stable")[:n_features]
    return observed[top_indices], log_ratios[top_indices] / log_ratios.max(initial=1e-9)


def _build_bucket_index(buckets: np.ndarray) -> np.ndarray:
    bucket_index = np.full(1 << _BUCKET_BITS, -1, np.int32)
    bucket_index[buckets] = np.arange(len(buckets))
    return bucket_index
