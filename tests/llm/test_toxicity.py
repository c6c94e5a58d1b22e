"""Tests for the FTRL update against the published formulas and for the classifier on held-out synthetic text."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from skytally.llm.toxicity import FtrlConfig, fit_toxicity, score_toxicity
from tests.helpers import collect_rows, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    with_clashing_columns,
)


def example(number):
    """Return (text, label). Every fifth text is toxic, by keyword or by the order of two words also found in clean texts."""
    rng = random.Random(number)
    words = random_words(number, 30, 200)
    filler = f"w{rng.randrange(200)}"
    is_toxic = number % 5 == 0
    phrases = (
        ["snarg", "Blorp!", f"you {filler} turnip"]
        if is_toxic
        else ["you", "turnip", f"turnip {filler} you"]
    )
    words.insert(rng.randrange(30), rng.choice(phrases))
    return " ".join(words), int(is_toxic)


def make_labelled_documents(spark, seeds):
    texts, labels = zip(*map(example, seeds))
    return make_documents(spark, texts, label=pa.array(labels))


@pytest.fixture(scope="module")
def model(spark):
    docs = make_labelled_documents(spark, range(1500))
    return fit_toxicity(docs, docs, task_bytes=120_000)


def test_ftrl_update_matches_published_formulas():
    learner = FtrlConfig(alpha=0.5, beta=1, l1=1, l2=2)
    z = np.array([0.5, -4, 0.5, 9])
    n = np.array([1.0, 4, 9, 1])
    weights = [-0.5 / (2 / 0.5 + 2), 3 / (3 / 0.5 + 2), 0]
    gradient = 1 / (1 + math.exp(-sum(weights))) - 1
    sigma = (np.sqrt(n[:3] + gradient**2) - np.sqrt(n[:3])) / 0.5
    expected = [*(z[:3] + gradient - sigma * weights), 9]
    learner.learn(z, n, np.arange(3), label=1)
    assert z == pytest.approx(expected)


def test_sparse_model_classifies_held_out_texts(spark, model):
    scored_rows = collect_rows(
        score_toxicity(make_labelled_documents(spark, range(2000, 2500)), model),
        "label",
        "predicted",
    )
    assert sum(label != predicted for label, predicted in scored_rows) <= 3
    assert len(model.features) < 1000


def test_feature_selection_requires_correlation_with_label():
    """Out of 900 clean and 100 toxic texts, the features occur in: all, half of each class, 2 toxic, 2 clean, 200 clean."""
    counts = np.array([[900.0, 450, 0, 2, 200], [100, 50, 2, 0, 0]])
    assert FtrlConfig().admits(counts).tolist() == [False, False, True, False, True]
    assert not FtrlConfig().admits(counts * [[1], [0]]).any()


def test_learns_isolated_toxic_words_from_few_long_examples(spark):
    def make_long_documents(seeds):
        toxic_suffixes = [
            f" snarg{seed % 3}" if seed % 8 == 0 else "" for seed in seeds
        ]
        texts = [
            " ".join(random_words(seed, 600, 2000)) + suffix
            for seed, suffix in zip(seeds, toxic_suffixes)
        ]
        return make_documents(
            spark,
            texts,
            label=pa.array([int(bool(suffix)) for suffix in toxic_suffixes]),
        )

    train_df = make_long_documents(range(160))
    scored_rows = collect_rows(
        score_toxicity(
            make_long_documents(range(200, 400)), fit_toxicity(train_df, train_df)
        ),
        "label",
        "predicted",
    )
    assert sum(label != predicted for label, predicted in scored_rows) <= 4


def test_learns_rare_toxic_word_regardless_of_task_count(spark):
    rare_examples = [
        (" ".join([*random_words(seed, 30, 200), "zonk"]), 1)
        for seed in range(5000, 5026)
    ]
    texts, labels = zip(*map(example, range(1500)), *rare_examples[:6])
    train_df = make_documents(spark, texts, label=pa.array(labels))
    test_df = make_documents(spark, [text for text, _ in rare_examples[6:]])
    for task_bytes in (1 << 20, 24_000):
        model = fit_toxicity(train_df, train_df, task_bytes=task_bytes)
        assert values(score_toxicity(test_df, model), "predicted") == [1] * 20
        scored_rows = collect_rows(
            score_toxicity(make_labelled_documents(spark, range(2000, 2500)), model),
            "label",
            "predicted",
        )
        assert sum(label != predicted for label, predicted in scored_rows) <= 3


def test_distributed_training_does_not_overshoot_on_correlated_features(spark):
    """All words in the synthetic dialect correlate with the toxic label, but only the toxic keywords determine it."""

    def make_mixed_dialect_documents(seeds):
        texts, labels = [], []
        for seed in seeds:
            rng, in_dialect = random.Random(seed), seed % 2 == 0
            is_toxic = rng.random() < (0.4 if in_dialect else 0.05)
            words = [
                f"{'d' if in_dialect else 'w'}{rng.randrange(400)}"
                for _ in range(20 + seed % 7 * 30)
            ]
            texts.append(" ".join(words + [f"snarg{seed % 5}"] * is_toxic))
            labels.append(int(is_toxic))
        return make_documents(spark, texts, label=pa.array(labels))

    train_df = make_mixed_dialect_documents(range(3000))
    model = fit_toxicity(train_df, train_df, task_bytes=100_000)
    scored_rows = collect_rows(
        score_toxicity(make_mixed_dialect_documents(range(4000, 4500)), model),
        "label",
        "predicted",
    )
    assert sum(label != predicted for label, predicted in scored_rows) <= 10


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark, model):
    long_text = " ".join(f"v{i}" for i in range(100_000))
    texts = [*EDGE_CASE_TEXTS, long_text, f"{long_text} snarg"]
    docs = with_clashing_columns(
        make_documents(spark, texts, [None] * len(texts)), "score", "label"
    )
    scores, predictions = zip(
        *collect_rows(score_toxicity(docs, model), "score", "predicted")
    )
    assert (
        all(0 <= score <= 1 for score in scores) and scores[0] == scores[1] == scores[2]
    )
    assert predictions == (0,) * (len(texts) - 1) + (1,)
    assert collect_rows(score_toxicity(docs.limit(0), model)) == []


def test_model_is_invariant_to_row_order_and_duplicates_and_respects_size_limits(spark):
    docs = make_labelled_documents(spark, range(400))
    options = {"max_examples": 300, "max_weights": 5, "passes": 1}
    baseline_model, shuffled_model = (
        fit_toxicity(df, df, **options)
        for df in (docs, docs.union(docs).repartition(5))
    )
    assert (
        baseline_model.features.tolist() == shuffled_model.features.tolist()
        and len(baseline_model.features) == 6
    )
    assert baseline_model.weights == pytest.approx(shuffled_model.weights)


def test_scores_are_zero_without_valid_labels(spark):
    docs = make_documents(
        spark,
        ["snarg", None, "snarg"],
        [1, None, 2],
        label=pa.array([None, 1, 7], pa.int32()),
    )
    assert values(score_toxicity(docs, fit_toxicity(docs, docs)), "score") == [0, 0, 0]
