import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    create_labels_df,
    prose,
    collect_sorted,
    with_conflicting_columns,
)
from tillhouse.llm.domains import fit_domains
from tillhouse.llm.mixing import sample_mixture, fit_rates, plan_mixture

LANGUAGES = random.Random(23).choices(["en", "de", "fr"], [7, 2, 1], k=1_500)
WEIGHTS = {"en": 2, "de": 1, "fr": 1, "es": 5}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(24)
    texts = [prose(rng, rng.randint(10, 120), language) for language in LANGUAGES]
    return documents(spark, enumerate(texts)).cache()


@pytest.fixture(scope="module")
def model(spark, docs):
    labels = [*enumerate(LANGUAGES[:300]), (None, "es"), (1, None), (2, "xx")]
    return fit_domains(docs, create_labels_df(spark, labels, "string"), list(WEIGHTS))


def weighted_domain_tokens(rows, weight_column):
    return sum(
        row[weight_column] * row.n_tokens * np.array(row.posterior) for row in rows
    )


def test_posteriors_classify_held_out_texts_and_split_for_mixed_languages(model):
    rng = random.Random(25)
    assert model.domains == ("en", "de", "fr")
    monolingual = model.posteriors(
        pa.array([prose(rng, 30, language) for language in model.domains])
    )
    assert np.diag(monolingual).min() > 0.9
    mixed = model.posteriors(
        pa.array([prose(rng, 200, "de") + prose(rng, 200, "fr"), ""])
    )
    assert mixed[0, 1:].min() > 0.1 and mixed[1] == pytest.approx([1 / 3] * 3)


@pytest.mark.parametrize("max_rate", [4, 1])
def test_expected_and_sampled_tokens_match_target_proportions(docs, model, max_rate):
    plan_df = plan_mixture(docs, model, WEIGHTS, max_rate=max_rate)
    rows = plan_df.collect()
    expected = weighted_domain_tokens(rows, "rate")
    sampled = weighted_domain_tokens(rows, "copies")
    assert expected / expected.sum() == pytest.approx([0.5, 0.25, 0.25], abs=0.003)
    assert sampled / sampled.sum() == pytest.approx([0.5, 0.25, 0.25], abs=0.04)
    assert all(
        0 <= row.rate <= max_rate and abs(row.copies - row.rate) < 1 for row in rows
    )
    if max_rate == 4:
        assert expected.sum() == pytest.approx(
            sum(row.n_tokens for row in rows), rel=1e-3
        )
    assert collect_sorted(sample_mixture(plan_df).select("doc_id", "copy")) == sorted(
        (row.doc_id, copy_index) for row in rows for copy_index in range(row.copies)
    )


def test_diffuse_posteriors_require_projection_and_still_meet_targets(spark):
    rng = np.random.default_rng(26)
    target_shares = np.array([0.6, 0.3, 0.1])
    rows = zip(
        rng.integers(1, 500, 600).tolist(), rng.dirichlet([0.5] * 3, 600).tolist()
    )
    df = spark.createDataFrame(list(rows), "n_tokens long, posterior array<double>")
    df = df.coalesce(2).cache()
    rates = fit_rates(
        df, target_shares, total_tokens=100_000, max_rate=2, tolerance=1e-3
    )
    fitted_rows = df.withColumn("rate", rates.of(df["posterior"])).collect()
    assert len(rates.steps) > 1 and min(row.rate for row in fitted_rows) == 0
    assert weighted_domain_tokens(fitted_rows, "rate") == pytest.approx(
        100_000 * target_shares, abs=1_000
    )


def test_plan_handles_edge_case_rows_and_preserves_columns(spark, model):
    long_text = prose(random.Random(27), 400_000, "de")
    rows = [
        (None, "the ther"),
        (1, None),
        (2, ""),
        (3, " \t"),
        (4, long_text),
        (4, long_text),
    ]
    edge_case_docs = with_conflicting_columns(
        documents(spark, rows), "weight", "rate", "posterior", "copies"
    )
    plan_df = plan_mixture(edge_case_docs, model, {"de": 1})
    results = collect_sorted(plan_df.select("doc_id", "weight", "n_tokens", "copies"))
    assert [row[1:3] for row in results] == [
        ("extra", n) for n in (2, 0, 0, 0, 400_000, 400_000)
    ]
    assert [row[3] for row in results[1:]] == [0, 0, 0, 1, 1]


def test_empty_inputs_return_uniform_posteriors_and_no_rows(spark, docs, model):
    untrained_model = fit_domains(
        docs, create_labels_df(spark, [], "string"), ["en", "de"]
    )
    assert untrained_model.posteriors(pa.array(["anything"])).tolist() == [[0.5, 0.5]]
    assert (
        sample_mixture(plan_mixture(documents(spark, []), model, WEIGHTS)).collect()
        == []
    )


def test_rejects_weights_with_no_known_domain(docs, model):
    with pytest.raises(ValueError, match="Weights"):
        plan_mixture(docs, model, {"xx": 1})
