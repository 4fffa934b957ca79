"""Corpus resampling to target domain weights, using soft domain assignments.

A document with `n` tokens, domain posterior `p` and sampling rate `r` contributes `r * n * p` to
the expected token totals. Rates are fitted to the targets by projected gradient descent on a least
squares loss. Each step updates every rate by the dot product of `p` and a shared vector with one
entry per domain. These vectors determine all the rates, so each step needs a single aggregation
and no per-document state.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    col,
    explode,
    flatten,
    greatest,
    least,
    lit,
    posexplode_outer,
    sequence,
    shiftrightunsigned,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.batches import count_words, to_lists, iter_slices
from tillhouse.llm.columns import complex_literal, text_or_empty
from tillhouse.llm.domains import DomainModel
from tillhouse.sources.files import Steps


@dataclass(frozen=True)
class SamplingRates:
    """Sampling rates defined by a shared initial rate, `start`, and a series of gradient `steps`."""

    start: float
    max_rate: float
    steps: tuple[list[float], ...] = ()

    def of(self, posterior: Column) -> Column:
        def apply_step(rate: Column, step: Column) -> Column:
            updated_rate = rate + sum(
                posterior[k] * step[k] for k in range(len(self.steps[0]))
            )
            return least(greatest(updated_rate, lit(0.0)), lit(self.max_rate))

        if not self.steps:
            return lit(self.start)
        steps = complex_literal(self.steps, "array<array<double>>")
        return aggregate(steps, lit(self.start), apply_step)


def plan_mixture(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Compute per-document sampling rates so each domain's token share matches `weights`.

    Tokens are whitespace-delimited. Weights are normalized to sum to 1 over the model's domains,
    and missing weights default to 0. `total_tokens` defaults to the corpus token count, reduced if
    the most underrepresented domain would need a rate above `max_rate`. Infeasible targets are
    approximated as closely as the rate bounds allow.

    Returns all input rows and columns, adding or overwriting `n_tokens`, `posterior` (ordered as in
    `model.domains`), `rate` and `copies`. `copies` is the rate stochastically rounded using a hash
    of `seed`, `doc_id` and `text`, so reruns and duplicate rows get the same value. Null or empty
    texts have no tokens and a rate of 0. Empty input returns no rows.
    """
    shares = np.array([weights.get(domain, 0) for domain in model.domains], float)
    if not (
        0 < shares.sum() < math.inf and shares.min() >= 0 and 0 < max_rate < math.inf
    ):
        raise ValueError(
            "Weights must be nonnegative, and their sum and max_rate positive."
        )

    @arrow_udf("n_tokens long, posterior array<double>")
    def classify_texts(texts: pa.Array) -> pa.Array:
        text_batches = [texts[chunk] for chunk in iter_slices(texts)]
        n_tokens = np.concatenate([count_words(batch) for batch in text_batches])
        posteriors = to_lists(
            np.vstack([model.posteriors(batch) for batch in text_batches])
        )
        return pa.StructArray.from_arrays(
            [n_tokens, posteriors], ["n_tokens", "posterior"]
        )

    classified = docs.withColumn(
        "posterior", classify_texts(text_or_empty("text"))
    ).withColumns({name: col("posterior")[name] for name in ("n_tokens", "posterior")})
    with Steps(docs.sparkSession) as steps:
        doc_stats = steps.store(classified.select("n_tokens", "posterior"))
        rates = fit_rates(doc_stats, shares / shares.sum(), total_tokens, max_rate)
    uniform = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 11) / 2**53
    rate = when(col("n_tokens") > 0, rates.of(col("posterior"))).otherwise(0.0)
    return classified.withColumn("rate", rate).withColumn(
        "copies", ceil(col("rate") - uniform).cast("int")
    )


def sample_mixture(plan: DataFrame) -> DataFrame:
    """Repeat each row from `plan_mixture` `copies` times, adding a zero-based `copy` index."""
    copy_indices = when(col("copies") > 0, sequence(lit(0), col("copies") - 1))
    return plan.withColumn("copy", explode(copy_indices))


def fit_rates(
    doc_stats: DataFrame,
    shares: np.ndarray,
    total_tokens: float | None,
    max_rate: float,
    tolerance: float = 1e-4,
    max_steps: int = 100,
) -> SamplingRates:
    """Fit sampling rates in [0, `max_rate`] using `n_tokens` and `posterior` from every row.

    Residuals are weighted by the inverse of the posteriors' Gram matrix. This makes the gradient's
    Lipschitz constant 1 regardless of domain imbalance or correlation, and a single step is exact
    when no bounds are active. Iteration stops when the largest residual or the largest change in
    domain totals is at most `tolerance * total_tokens`, or after `max_steps`.
    """
    posterior = col("posterior")
    n_tokens = col("n_tokens")
    n_domains = len(shares)
    outer_product = flatten(
        transform(posterior, lambda p: transform(posterior, lambda q: p * q))
    )
    gram = _weighted_sum(doc_stats, n_tokens, outer_product, n_domains**2).reshape(
        n_domains, n_domains
    )
    domain_tokens = gram.sum(axis=1)
    if not domain_tokens.any():
        return SamplingRates(0.0, max_rate)
    if total_tokens is None:
        has_target = shares > 0
        total_tokens = min(
            domain_tokens.sum(),
            max_rate * (domain_tokens[has_target] / shares[has_target]).min(),
        )

    rates = SamplingRates(
        float(np.clip(total_tokens / domain_tokens.sum(), 0, max_rate)), float(max_rate)
    )
    preconditioner = np.linalg.pinv(gram, rcond=1e-10, hermitian=True)
    totals = rates.start * domain_tokens
    max_change = math.inf
    while len(rates.steps) < max_steps:
        residual = shares * total_tokens - totals
        if min(np.abs(residual).max(), max_change) <= tolerance * total_tokens:
            break
        rates = SamplingRates(
            rates.start,
            rates.max_rate,
            (*rates.steps, (preconditioner @ residual).tolist()),
        )
        previous_totals = totals
        totals = _weighted_sum(
            doc_stats, n_tokens * rates.of(posterior), posterior, n_domains
        )
        max_change = np.abs(totals - previous_totals).max()
    return rates


def _weighted_sum(
    df: DataFrame, weight: Column, vector: Column, size: int
) -> np.ndarray:
    exploded = df.select(weight.alias("weight"), vector.alias("vector")).select(
        "weight", posexplode_outer("vector").alias("index", "value")
    )
    sums = dict(
        exploded.groupBy("index").agg(F.sum(col("weight") * col("value"))).collect()
    )
    return np.array([sums.get(index, 0.0) for index in range(size)])
