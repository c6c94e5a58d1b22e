"""Tests for Kneser-Ney models against the textbook recursion, and language identification on held-out synthetic text."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skytally.llm import kneser_ney
from skytally.llm.language import fit_languages, identify_languages
from tests.helpers import collect_rows
from tests.llm.corpora import make_documents, with_clashing_columns

SYLLABLES = {
    "aa": "ka lo mi tan ur",
    "bb": "ka ol im nat ré",
    "cc": "жи ра ло ка",
    "unseen": "klm aoi rut nk",
}


def generate_text(language, seed, n_words=30):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_language_documents(spark, languages, seeds):
    pairs = [
        (language, generate_text(language, seed, 5 + seed % 60))
        for language in languages
        for seed in seeds
    ]
    return make_documents(
        spark,
        [text for _, text in pairs],
        lang=pa.array([language for language, _ in pairs]),
    )


def packed(gram):
    return int.from_bytes(gram.encode("utf-16-be"))


def reference_probability(counts, gram):
    if not gram:
        return 1 / 65536
    continuation_counts = Counter(other[1:] for other in counts)
    context_counts = [
        count for other, count in counts.items() if other[:-1] == gram[:-1]
    ]
    if not context_counts:
        return reference_probability(continuation_counts, gram[1:])
    n1, n2 = (1 + list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    backoff_term = (
        discount
        * len(context_counts)
        * reference_probability(continuation_counts, gram[1:])
    )
    return (max(counts[gram] - discount, 0) + backoff_term) / sum(context_counts)


@pytest.fixture(scope="module")
def models(spark):
    return fit_languages(
        make_language_documents(spark, ["aa", "bb", "cc"], range(700)),
        false_rejections=0.02,
    )


def test_extracts_lowercase_letter_ngrams_per_text():
    texts = ["Ab, 1c", None, "...", "é", "  Жи  ра"]
    ngrams, offsets = kneser_ney.character_ngrams(pa.array(texts))
    for text, actual in zip(texts, np.split(ngrams, offsets[1:-1])):
        padded = "   " + "".join(
            f"{word} " for word in re.findall(r"[^\W\d]+", (text or "").lower())
        )
        assert actual.tolist() == [
            packed(padded[start : start + 4]) for start in range(len(padded) - 3)
        ]


def test_probabilities_match_reference_and_sum_to_one_regardless_of_sharding(spark):
    text = generate_text("aa", 1, 80) + " 語"
    counts = Counter(
        text[start : start + 4] for start in range(len(text) - 3)
    ) + Counter(["語aka"])
    ngrams = np.array(list(map(packed, counts)), np.uint64).view(np.int64)
    table = pa.table(
        {"lang": ["aa"] * len(counts), "gram": ngrams, "count": list(counts.values())}
    )
    estimated = (
        kneser_ney.estimate_models(spark.createDataFrame(table), max_entries)
        for max_entries in (10_000, 60)
    )
    unsharded, sharded = (
        [shard["aa"] for shard in models.parts()] for models in estimated
    )

    def compute_probabilities(shards, ngrams):
        return np.exp(
            sum(kneser_ney.log_probabilities(shard, ngrams) for shard in shards)
        )

    query_ngrams = [*list(counts)[:30], "語aka", "zzzz", "zzka", "kaka"]
    all_continuations = np.uint64(packed(" ka") << 16) + np.arange(
        65536, dtype=np.uint64
    )
    for shards in (unsharded, sharded):
        actual = compute_probabilities(
            shards, np.array(list(map(packed, query_ngrams)), np.uint64)
        )
        assert actual == pytest.approx(
            [reference_probability(counts, gram) for gram in query_ngrams]
        )
        assert compute_probabilities(shards, all_continuations).sum() == pytest.approx(
            1
        )
    shard_sizes = [len(shard[0]) for shard in sharded]
    assert max(shard_sizes) <= 60 < len(unsharded[0][0]) == sum(shard_sizes)


def test_predictions_for_imbalanced_languages_are_independent_of_shard_size(spark):
    train_df = make_language_documents(spark, ["aa"], range(300)).union(
        make_language_documents(spark, ["cc"], [1])
    )
    test_df = make_language_documents(spark, ["aa", "cc"], range(1000, 1020))
    unsharded, sharded = (
        collect_rows(
            identify_languages(
                test_df, fit_languages(train_df, max_entries=max_entries)
            ),
            "lang",
            "lang_pred",
            "cross_entropy",
        )
        for max_entries in (10_000, 100)
    )
    assert [predicted for _, predicted, _ in sharded] == [
        lang for lang, _, _ in sharded
    ]
    assert [row[2] for row in sharded] == pytest.approx(
        [row[2] for row in unsharded], rel=1e-12
    )


def test_identifies_held_out_texts_and_rejects_unseen_language(spark, models):
    predictions_df = identify_languages(
        make_language_documents(spark, SYLLABLES, range(1000, 1200)), models
    )
    rows = collect_rows(predictions_df, "lang", "lang_pred", "score", "rejected")
    known, unseen = rows[:600], rows[600:]
    assert np.mean([lang == predicted for lang, predicted, _, _ in known]) > 0.99
    assert np.mean([score for _, _, score, _ in known]) > 0.95
    assert (
        np.mean([row[3] for row in known]) < 0.06
        and np.mean([row[3] for row in unseen]) > 0.95
    )


def test_handles_edge_case_documents(spark, models):
    texts = [
        None,
        "",
        "12 ... 😀",
        "́",
        generate_text("aa", 1, 1000) + generate_text("cc", 1, 50_000),
        "𐐀",
    ]
    docs = with_clashing_columns(
        make_documents(spark, texts, [None, 1, 1, 2, 3, 4]),
        "score",
        "rejected",
        "cross_entropy",
    )
    rows = collect_rows(
        identify_languages(docs, models),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )
    assert rows[:4] == [("und", 0, None, True)] * 4
    assert rows[4][0] == "cc" and rows[5][0] in models.tables and 0 < rows[5][1] <= 1
    assert collect_rows(identify_languages(docs.limit(0), models)) == []


def test_predicts_undetermined_without_labelled_text(spark):
    docs = make_documents(spark, ["kalo", None], lang=pa.array([None, "aa"]))
    assert (
        collect_rows(
            identify_languages(docs, fit_languages(docs)), "lang_pred", "score"
        )
        == [("und", 0)] * 2
    )
