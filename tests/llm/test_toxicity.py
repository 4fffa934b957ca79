import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    insulting,
    create_labels_df,
    prose,
    collect_sorted,
    with_conflicting_columns,
)
from tillhouse.llm.toxicity import fit_toxicity, toxicity_score
from tillhouse.llm.training_sample import sample_labelled


def generate_examples(seed, count):
    """Generate synthetic texts in which every fifth text is toxic."""
    rng = random.Random(seed)
    return [
        (prose if n % 5 else insulting)(rng, rng.randint(30, 300)) for n in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark, [*enumerate(generate_examples(9, 500)), (500, None), (None, "no id")]
    )
    labels = [(n, int(n % 5 == 0)) for n in range(500)] + [
        (500, 0),
        (None, 1),
        (1, None),
        (0, 1),
    ]
    return fit_toxicity(
        with_conflicting_columns(docs_df, "label", "class"),
        create_labels_df(spark, labels),
    )


def scores(spark, model, texts):
    docs_df = with_conflicting_columns(documents(spark, enumerate(texts)), "score")
    scored_rows = collect_sorted(
        docs_df.select("doc_id", toxicity_score("text", model))
    )
    return np.array([score for _, score in scored_rows])


def test_classifies_held_out_texts_accurately(spark, model):
    predicted_toxic = scores(spark, model, generate_examples(10, 300)) >= 0.7
    assert np.mean(predicted_toxic == (np.arange(300) % 5 == 0)) >= 0.99


def test_detects_unseen_misspellings_from_subwords(spark, model):
    rng = random.Random(11)
    misspellings = ["blorvakk", "ZIMPFUD!", "grokmuzes", "bblorvak"]
    assert (
        scores(
            spark, model, [insulting(rng, 50, [word]) for word in misspellings]
        ).min()
        >= 0.7
    )


def test_scores_edge_case_texts_independently_without_truncation(spark, model):
    rng = random.Random(12)
    clean_text = prose(rng, 300_000)
    texts = [
        None,
        "",
        " \n",
        "...",
        clean_text,
        clean_text + " blorvak" * 15_000,
        "😀 \x00",
        "😀 \x00",
    ]
    batch_scores = scores(spark, model, texts)
    assert list(batch_scores >= 0.7) == [False] * 5 + [True] + [False] * 2
    individual_scores = [
        model.probabilities(pa.array([text or ""]))[0] for text in texts
    ]
    assert batch_scores == pytest.approx(individual_scores)


def test_handles_empty_training_and_scoring_input(spark, model):
    untrained_model = fit_toxicity(documents(spark, []), create_labels_df(spark, []))
    assert list(scores(spark, untrained_model, ["anything", None])) == [0.5, 0.5]
    assert len(scores(spark, model, [])) == 0


def test_model_trained_without_toxic_examples_flags_nothing(spark):
    texts = generate_examples(13, 20)
    negative_only_model = fit_toxicity(
        documents(spark, enumerate(texts)), create_labels_df(spark, [(1, 0), (2, 0)])
    )
    assert scores(spark, negative_only_model, texts).max() < 0.5


def test_sample_respects_row_and_byte_limits_without_truncation(spark):
    docs_df = documents(
        spark, [(n, f"{n:04d}" * 25) for n in range(200)] + [(200, "x" * 9_000)]
    )
    labels_df = create_labels_df(spark, [(n, int(n < 5)) for n in range(201)])
    texts, classes = sample_labelled(
        docs_df.filter("doc_id < 200"), labels_df, (0, 1), 20, 10**6
    )
    assert np.bincount(classes)[1] == 5 and np.bincount(classes)[0] in (19, 20)
    texts, _ = sample_labelled(docs_df, labels_df, (0, 1), 500, 1_050)
    assert [len(text) for text in texts.to_pylist()] == [100] * 10
