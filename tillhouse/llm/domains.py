"""Text classifier that predicts posterior probabilities over domains such as languages or genres."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.batches import parent_indices, text_bytes, iter_slices
from tillhouse.llm.softmax import Adam, balanced_errors, softmax
from tillhouse.llm.training_sample import sample_labelled

_FEATURE_BITS = 10
_N_FEATURES = 1 << _FEATURE_BITS


@dataclass(frozen=True)
class DomainModel:
    """A softmax regression on the square roots of a text's hashed byte-trigram frequencies."""

    domains: tuple[str, ...]
    weights: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return (n_texts, n_domains) probabilities, uniform for texts shorter than three bytes."""
        return softmax((_extract_features(texts) @ self.weights).astype(np.float64))


def fit_domains(
    docs_df: DataFrame,
    labels_df: DataFrame,
    domains: Sequence[str],
    rows_per_domain: int = 1_000,
    max_sample_bytes: int = 24 << 20,
    ridge: float = 2e-5,
    epochs: int = 150,
) -> DomainModel:
    """Train a domain classifier on `docs_df` (`doc_id`, `text`) and `labels_df` (`doc_id`, `label`).

    The training sample contains untruncated texts, capped at `rows_per_domain` per domain and
    `max_sample_bytes` in total. Labels that are null or not in `domains` are ignored. Domains without
    examples are dropped; if there are no examples at all, all are kept with uniform posteriors.
    """
    texts, classes = sample_labelled(
        docs_df, labels_df, domains, rows_per_domain, max_sample_bytes
    )
    if len(texts) == 0:
        return DomainModel(
            tuple(domains), np.zeros((_N_FEATURES, len(domains)), np.float32)
        )
    observed_classes, classes = np.unique(classes, return_inverse=True)
    features = np.vstack(
        [_extract_features(texts[chunk]) for chunk in iter_slices(texts)]
    )
    weights = np.zeros((_N_FEATURES, len(observed_classes)), np.float32)
    optimiser = Adam([weights], [0.05])
    for _ in range(epochs):
        errors = balanced_errors(features @ weights, classes).astype(np.float32)
        optimiser.step([features.T @ errors + ridge * weights])
    return DomainModel(tuple(domains[index] for index in observed_classes), weights)


def _extract_features(texts: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(texts)
    data_u32 = data.astype(np.uint32)
    text_ids = parent_indices(offsets)
    trigrams = data_u32[:-2] << 16 | data_u32[1:-1] << 8 | data_u32[2:]
    flat_indices = text_ids[2:] * _N_FEATURES + (
        trigrams * np.uint32(0x9E3779B1) >> (32 - _FEATURE_BITS)
    )
    counts = np.bincount(
        flat_indices[text_ids[2:] == text_ids[:-2]], minlength=len(texts) * _N_FEATURES
    )
    counts = counts.reshape(-1, _N_FEATURES).astype(np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
