"""Tests for substring deduplication against a brute-force sliding-window reference."""

import pytest

from skytally.llm.substrings import remove_repeats
from tests.helpers import collect_by_key, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    with_clashing_columns,
    words_of,
)


def reference_substring_dedup(texts, window):
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            removed_positions |= (
                set(range(start, start + window)) if ngram in seen else set()
            )
            seen.add(ngram)
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return deduplicated


@pytest.mark.parametrize("window", [1, 7, 20])
def test_deduplicated_words_match_reference(spark, window):
    passage = random_words(0, 60)
    shifted_excerpts = [
        random_words(n, n)
        + passage[n % 7 : n % 7 + 18 + n % 5]
        + random_words(-n - 1000, 3)
        for n in range(1, 60)
    ]
    small_vocab_samples = [
        random_words(seed, 80, vocabulary=2 + seed % 2) for seed in range(100, 160)
    ]
    texts = EDGE_CASE_TEXTS + [
        " ".join(words)
        for words in [*shifted_excerpts, passage, *small_vocab_samples, *[passage] * 70]
    ]
    docs = make_documents(spark, texts[::-1], range(len(texts) - 6, -6, -1))

    actual = collect_by_key(
        remove_repeats(docs, window, shard_bytes=5000),
        "doc_id",
        "text",
        "n_words",
        "n_removed",
    )
    for doc_id, (text, expected) in enumerate(
        zip(texts, reference_substring_dedup(texts, window)), start=-5
    ):
        cleaned_text, n_words, n_removed = actual[doc_id]
        assert (words_of(cleaned_text), n_words, n_removed) == (
            expected,
            len(words_of(text)),
            len(words_of(text)) - len(expected),
        )
        assert n_removed or cleaned_text == text


def test_duplicate_span_is_maximal_and_records_source_doc_id(spark):
    source_words = random_words(1, 150_000)
    duplicate_text = "Before\n" + " ".join(source_words[-103:-3]) + "\tafter"
    actual = collect_by_key(
        remove_repeats(
            make_documents(spark, [" ".join(source_words), duplicate_text], [5, 9])
        ),
        "doc_id",
        "text",
        "repeats",
    )
    assert actual[9] == (
        "Before\nafter",
        [{"start": 1, "end": 101, "source_doc_id": 5}],
    )
    assert actual[5][1] == []


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    text = " ".join(random_words(1, 25))
    docs = with_clashing_columns(
        make_documents(spark, [text] * 3, [None, 4, 4]),
        "shard",
        "rest",
        "target",
        "n_words",
    )
    deduplicated_df = remove_repeats(
        docs.join(spark.range(5).toDF("doc_id"), "doc_id", "left")
    )
    assert sorted(
        collect_rows(deduplicated_df, "n_removed", "doc_id", "shard", "rest"), key=str
    ) == [
        (0, 4, "mine", "mine"),
        (25, 4, "mine", "mine"),
        (25, None, "mine", "mine"),
    ]
    assert collect_rows(remove_repeats(docs.limit(0))) == []
