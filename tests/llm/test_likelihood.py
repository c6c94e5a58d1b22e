"""Tests for the lattice against brute-force segmentation, and document scores against a reference implementation."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skytally.llm.lattice import Lattice, PieceTrie, read_vocabulary
from skytally.llm.likelihood import fit_subword_model, score_likelihood
from skytally.llm.queries import VOCABULARY_FILE, tokenizer_file
from tests.helpers import collect_rows, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    ascii_lower,
    random_words,
    with_clashing_columns,
    words_of,
)

TRAINING_TEXTS = [" ".join(random_words(seed, 40, 300)) for seed in range(40)] + [
    None,
    "ONE one",
    "ONE one",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_subword_model(
        make_documents(spark, TRAINING_TEXTS), tokenizer_file(VOCABULARY_FILE)
    )


def iter_segmentations(word, pieces):
    if not word:
        yield []
    for piece in pieces:
        if word.startswith(piece):
            yield from (
                [piece, *rest]
                for rest in iter_segmentations(word[len(piece) :], pieces)
            )


def log10_marginal(word, log_probabilities):
    forward = [0.0]
    for end in range(1, len(word) + 1):
        starts = (
            start
            for start in range(max(0, end - 48), end)
            if word[start:end] in log_probabilities
        )
        forward.append(
            np.logaddexp.reduce(
                [
                    forward[start] + log_probabilities[word[start:end]]
                    for start in starts
                ]
            )
        )
    return forward[-1] / math.log(10)


def test_lattice_sums_over_all_segmentations():
    pieces = {
        b"\n": 0.1,
        b"a": 0.2,
        b"b": 0.15,
        b"\na": 0.1,
        b"ab": 0.25,
        b"aba": 0.12,
        b"\nbaab": 0.08,
    }
    words = [b"abab", b"b", b"baabaaba"]
    counts = np.array([2, 1, 5])
    lattice = Lattice(
        pa.array(words), PieceTrie(list(pieces)), np.log(list(pieces.values()))
    )

    marginals, expected_counts = [], Counter()
    for word, count in zip(words, counts):
        path_probs = [
            (path, math.prod(map(pieces.get, path)))
            for path in iter_segmentations(b"\n" + word, pieces)
        ]
        marginals.append(sum(prob for _, prob in path_probs))
        for path, prob in path_probs:
            expected_counts.update(
                {
                    piece: freq * count * prob / marginals[-1]
                    for piece, freq in Counter(path).items()
                }
            )
    assert lattice.log_marginals() == pytest.approx(np.log(marginals))
    assert lattice.expected_uses(counts) == pytest.approx(
        [expected_counts[piece] for piece in pieces]
    )


def test_scores_match_reference(spark, model):
    texts = (
        EDGE_CASE_TEXTS
        + TRAINING_TEXTS[:5]
        + [" ".join(random_words(99, 3000, 900)), "one"]
    )
    docs = with_clashing_columns(
        make_documents(spark, texts, [None, 1, 1, *range(3, len(texts))]),
        "score",
        "count",
    )
    counts = Counter(
        token
        for text in TRAINING_TEXTS
        for token in [*words_of(ascii_lower(text)), " end"]
    )
    assert (model.n_tokens, model.n_types) == (counts.total(), len(counts))
    assert np.exp(model.log_probabilities).sum() == pytest.approx(1)
    pieces = dict(
        zip(read_vocabulary(tokenizer_file(VOCABULARY_FILE)), model.log_probabilities)
    )

    rows = collect_rows(
        score_likelihood(docs, model, shard_bytes=3000),
        "text",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    assert Counter(row[0] for row in rows) == Counter(texts)
    for text, *actual in rows:
        words = words_of(ascii_lower(text))
        freqs = [counts[token] for token in [*words, " end"]]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in freqs
        )
        lattice_score = sum(
            log10_marginal(b"\n" + word.encode(), pieces) for word in words
        )
        expected = [
            len(freqs),
            sum(map(bool, freqs)),
            base_score,
            lattice_score + model.log_probabilities[-1] / math.log(10),
        ]
        assert actual == pytest.approx(expected)


def test_training_improves_held_out_likelihood(spark, model):
    held_out_df = make_documents(spark, [" ".join(random_words(1000, 200, 300))])
    untrained = fit_subword_model(
        held_out_df.limit(0), tokenizer_file(VOCABULARY_FILE), passes=1
    )
    [(n_known, base_score, untrained_score)] = collect_rows(
        score_likelihood(held_out_df, untrained), "n_known", "base_score", "score"
    )
    assert (n_known, base_score) == (0, 0)
    assert (
        untrained_score
        < 2 * values(score_likelihood(held_out_df, model), "score")[0]
        < 0
    )
    assert collect_rows(score_likelihood(held_out_df.limit(0), model)) == []
