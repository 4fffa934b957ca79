import random

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    create_labels_df,
    prose,
    collect_sorted,
    with_conflicting_columns,
)
from tillhouse.llm.quality import (
    STATISTICS,
    document_statistics,
    fit_quality,
    score_quality,
)


def generate_low_quality_text(rng):
    """Generate synthetic prose and corrupt it in one of four ways."""
    words = prose(rng, rng.randint(60, 300)).split()
    return rng.choice(
        [
            " ".join(word.upper() + "!!" for word in words),
            " ".join(word + "###" for word in words),
            " | ".join(words),
            " ".join([words[0]] * len(words)),
        ]
    )


@pytest.fixture(scope="module")
def statistics(spark):
    """Return statistics for high-quality (odd IDs) and low-quality (even IDs) documents."""
    rng = random.Random(7)
    texts = [
        prose(rng, rng.randint(60, 300)) if n % 2 else generate_low_quality_text(rng)
        for n in range(600)
    ]
    return document_statistics(documents(spark, enumerate(texts))).cache()


@pytest.fixture(scope="module")
def model(spark, statistics):
    labels = [(n, n % 2) for n in range(400)] + [(1, 1), (None, 0), (3, None), (5, 7)]
    return fit_quality(
        statistics,
        with_conflicting_columns(create_labels_df(spark, labels), "statistics"),
    )


def test_classifies_held_out_documents_accurately(statistics, model):
    scores = collect_sorted(score_quality(statistics.filter("doc_id >= 400"), model))
    assert np.mean([(score >= 0.5) == doc_id % 2 for doc_id, score in scores]) >= 0.98


def test_distributed_fit_matches_reference_quadratic_discriminant(statistics, model):
    features = np.array([row[1] for row in collect_sorted(statistics)])[:400]
    classes = [features[0::2], features[1::2]]
    class_covariances = [np.cov(samples.T, bias=True) for samples in classes]
    test_points = np.linspace(classes[0].mean(axis=0), classes[1].mean(axis=0), 200)
    log_densities = []
    for samples, covariance in zip(classes, class_covariances):
        covariance = 0.9 * covariance + 0.1 * np.mean(class_covariances, axis=0)
        diagonal = 0.1 * np.diag(covariance) + 1e-3 * features.var(axis=0) + 1e-4
        covariance = 0.9 * covariance + np.diag(diagonal)
        centred = test_points - samples.mean(axis=0)
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        log_densities.append(-0.5 * (distances + np.linalg.slogdet(covariance)[1]))
    expected = np.exp(log_densities[1] - np.logaddexp(*log_densities))
    assert model.probabilities(test_points) == pytest.approx(expected, abs=1e-6)


def test_statistics_match_hand_computed_values(spark):
    rows = collect_sorted(
        document_statistics(documents(spark, [(0, "Go"), (1, "Go Go stop!\nGo\nGo")]))
    )
    ratios = dict(zip(STATISTICS, np.sin(rows[1][1]) ** 2))
    # The smoothed denominators are 5 + 20 words and 17 + 120 bytes.
    assert rows[1][1][:2] == pytest.approx(np.log1p([5, 13 / 25]))
    expected = {"capitals": 4 / 137, "exclamations": 1 / 137, "repeated_lines": 2 / 137}
    expected |= {
        "distinct_words": 2 / 25,
        "commonest_word": 4 / 25,
        "doubled_words": 2 / 25,
    }
    expected |= {"repeated_word_pairs": 1 / 25, "short_words": 4 / 25, "digits": 0}
    assert {name: ratios[name] for name in expected} == pytest.approx(expected)


def test_scores_edge_case_rows_without_truncation(spark, model):
    spam_text = prose(random.Random(8), 200) + " SPAM!!" * 400_000
    rows = [(None, "x"), (1, None), (2, ""), (3, " \n"), (4, spam_text), (4, spam_text)]
    docs_df = with_conflicting_columns(documents(spark, rows), "statistics", "score")
    scores = [
        score
        for _, score in collect_sorted(
            score_quality(document_statistics(docs_df), model)
        )
    ]
    assert len(scores) == 6 and all(0 <= score <= 1 for score in scores)
    assert scores[1] == scores[2] and scores[4] == scores[5] < 0.5


def test_handles_missing_classes_and_empty_input(spark, statistics, model):
    untrained_model = fit_quality(statistics, create_labels_df(spark, []))
    assert {
        score for _, score in collect_sorted(score_quality(statistics, untrained_model))
    } == {0.5}
    positive_only_model = fit_quality(
        statistics, create_labels_df(spark, [(1, 1), (3, 1), (5, 1)])
    )
    assert (
        min(
            score
            for _, score in collect_sorted(
                score_quality(statistics, positive_only_model)
            )
        )
        > 0.5
    )
    assert (
        score_quality(document_statistics(documents(spark, [])), model).collect() == []
    )
