"""Quality classifier using regularised quadratic discriminant analysis of document statistics.

High-quality prose clusters in feature space, while low-quality text deviates in many directions:
all caps, symbols, navigation menus, repetition. A Gaussian with a separate covariance per class
captures this, whereas a linear decision boundary cannot (Friedman, "Regularized Discriminant
Analysis", 1989).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tillhouse.llm.batches import (
    EncodedWords,
    encode_pieces,
    segment_sums,
    parent_indices,
    run_starts,
    mix64,
    split_words,
    text_bytes,
    to_lists,
    iter_slices,
)
from tillhouse.llm.columns import text_or_empty

_BYTE_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops_and_commas": b".,",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
}
STATISTICS = (
    "words",
    "word_length",
    *_BYTE_CLASSES,
    "short_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_word_pairs",
    "repeated_lines",
)
# Fraction of the overall variance added to each variance to keep covariances positive definite.
_VARIANCE_FLOOR = 1e-3
# Smoothing terms added to the denominators so that very short texts don't produce extreme ratios.
_EXTRA_WORDS, _EXTRA_BYTES = 20, 120


@dataclass(frozen=True)
class QualityModel:
    """One Gaussian per class (0 and 1), with covariances stored as inverse Cholesky factors."""

    means: np.ndarray
    whiteners: np.ndarray
    log_weights: np.ndarray

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of statistics."""
        # Avoid matrix multiplication, whose per-row rounding depends on the batch size.
        log_joint_0, log_joint_1 = (
            log_weight
            - 0.5
            * np.square(sum(map(np.outer, (statistics - mean).T, whitener.T))).sum(
                axis=1
            )
            for mean, whitener, log_weight in zip(
                self.means, self.whiteners, self.log_weights
            )
        )
        return np.exp(-np.logaddexp(0, log_joint_0 - log_joint_1))


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the `statistics` of the full `text` for each row, ignoring other columns.

    Counts are log-transformed and ratios are arcsine-square-root-transformed to make both closer to
    Gaussian. Null text is treated as empty, and all statistics of an empty text are 0.
    """

    @arrow_udf("array<double>")
    def statistics_udf(texts: pa.Array) -> pa.Array:
        return to_lists(
            np.vstack(
                [_compute_statistics(texts[chunk]) for chunk in iter_slices(texts)]
            )
        )

    return docs.select(
        "doc_id", statistics_udf(text_or_empty("text")).alias("statistics")
    )


def fit_quality(
    statistics: DataFrame,
    labels: DataFrame,
    pooling: float = 0.1,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit the model on every document labelled 0 or 1 in `labels` (`doc_id`, `label`).

    Each class covariance is shrunk towards the pooled covariance by `pooling`, then towards its own
    diagonal by `shrinkage`. Tasks emit only sums of products, so any number of labels is supported.
    Null ids and other label values are ignored, duplicate labels count once, and a document with
    both labels contributes to both classes. A class without examples falls back to the overall mean
    and the pooled covariance. With no examples at all, every score is 0.5.
    """
    n_dims = len(STATISTICS) + 1

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, n_dims, n_dims))
        for batch in batches:
            rows = np.column_stack(
                [np.ones(len(batch)), _to_matrix(batch["statistics"])]
            )
            for label in (0, 1):
                class_rows = rows[batch["label"].to_numpy() == label]
                sums[label] += class_rows.T @ class_rows
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    valid_labels = (
        labels.filter(col("label").isin(0, 1)).select("doc_id", "label").distinct()
    )
    moments_df = (
        statistics.select("doc_id", "statistics")
        .join(valid_labels, "doc_id")
        .mapInArrow(compute_partial_moments, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    moments = np.zeros((2, n_dims, n_dims))
    for flat_idx, value in moments_df.collect():
        moments.flat[flat_idx] = value
    return _fit_from_moments(moments, pooling, shrinkage)


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and `score` (probability of label 1) for each row of `document_statistics`.

    Rows are scored independently, so duplicate and null ids are preserved. Empty input returns no
    rows.
    """

    @arrow_udf("double")
    def score_udf(rows: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_to_matrix(rows)))

    return statistics.select("doc_id", score_udf("statistics").alias("score"))


def _to_matrix(statistics: pa.ListArray) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _fit_from_moments(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    """Fit the model from `moments`, the per-class sums of outer products of (1, statistics)."""

    def centre_moments(sums: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        mean = sums[0, 1:] / max(sums[0, 0], 1)
        return sums[0, 0], mean, sums[1:, 1:] - sums[0, 0] * np.outer(mean, mean)

    total, overall_mean, overall_scatter = centre_moments(moments.sum(axis=0))
    variance_floor = _VARIANCE_FLOOR * np.diag(overall_scatter) / max(total, 1) + 1e-4
    class_moments = [centre_moments(sums) for sums in moments]
    pooled = sum(scatter for _, _, scatter in class_moments) / max(total, 1)
    means, whiteners, log_weights = [], [], []
    for count, mean, scatter in class_moments:
        covariance = (1 - pooling) * (
            scatter / count if count else pooled
        ) + pooling * pooled
        diagonal = shrinkage * np.diag(covariance) + variance_floor
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + np.diag(diagonal))
        means.append(mean if count else overall_mean)
        whiteners.append(np.linalg.inv(factor))
        log_weights.append(
            np.log((count + 1) / (total + 2)) - np.log(np.diag(factor)).sum()
        )
    return QualityModel(np.array(means), np.array(whiteners), np.array(log_weights))


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` per text."""
    data, byte_offsets = text_bytes(texts)
    n_bytes = np.diff(byte_offsets) + _EXTRA_BYTES
    class_lookup = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values(), start=1):
        class_lookup[list(class_bytes)] = class_id
    class_ids = class_lookup[data]
    byte_counts = [
        np.diff(np.searchsorted(np.flatnonzero(class_ids == class_id), byte_offsets))
        for class_id in range(1, len(_BYTE_CLASSES) + 1)
    ]

    words = split_words(texts)
    n_words = np.diff(words.offsets)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    word_counts = [
        segment_sums(lengths <= 3, words.offsets),
        *_repetition_counts(words),
    ]

    lines = encode_pieces(pc.split_pattern(texts, "\n"))
    text_idx, line_codes, count = _count_codes_per_text(
        parent_indices(lines.offsets), lines.codes
    )
    duplicate_bytes = (count - 1) * pc.binary_length(lines.vocabulary).to_numpy()[
        line_codes
    ]

    ratios = [
        *(count / n_bytes for count in byte_counts),
        *(count / (n_words + _EXTRA_WORDS) for count in word_counts),
        np.bincount(text_idx, duplicate_bytes, len(texts)) / n_bytes,
    ]
    sizes = [n_words, segment_sums(lengths, words.offsets) / (n_words + _EXTRA_WORDS)]
    return np.column_stack([*np.log1p(sizes), *np.arcsin(np.sqrt(ratios))])


def _repetition_counts(words: EncodedWords) -> list[np.ndarray]:
    """Count distinct words, top-word occurrences, doubled words and repeated bigrams per text."""
    n_texts = len(words.offsets) - 1
    parents = parent_indices(words.offsets)
    text_idx, _, counts = _count_codes_per_text(parents, words.codes)
    top_word_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(top_word_counts, text_idx, counts)

    in_text = parents[1:] == parents[:-1]
    parents = parents[1:][in_text]
    left = words.codes[:-1][in_text]
    right = words.codes[1:][in_text]
    bigram_hashes = mix64(left.astype(np.uint64) << 32 | right.astype(np.uint64)) >> 32
    bigram_texts, _, bigram_counts = _count_codes_per_text(
        parents, bigram_hashes.astype(np.int64)
    )
    return [
        np.bincount(text_idx, minlength=n_texts),
        top_word_counts,
        np.bincount(parents[left == right], minlength=n_texts),
        np.bincount(bigram_texts, bigram_counts - 1, n_texts),
    ]


def _count_codes_per_text(
    text_idx: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text index, 32-bit code) pairs and their occurrence counts."""
    keys = np.sort(text_idx << 32 | codes)
    starts = np.flatnonzero(run_starts(keys))
    return (
        keys[starts] >> 32,
        keys[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(keys)),
    )
