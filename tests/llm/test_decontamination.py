"""Tests for the FM-index and decontamination against a brute-force search."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm.decontamination import find_contamination
from skytally.llm.fm_index import FMIndex, suffix_array
from tests.helpers import get_executed_plan, collect_rows, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    ascii_lower,
    random_words,
    with_clashing_columns,
)

SYMBOLS = st.integers(1, 4)
PATTERNS = st.lists(SYMBOLS, min_size=1, max_size=4)


def make_benchmark(spark, texts, ids=None):
    return make_documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def reference_contamination_search(text, items, window):
    def tokenize(raw_text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(raw_text))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        size = min(window, len(item))
        ngrams = (
            [item[start : start + size] for start in range(len(item) - size + 1)]
            if item
            else []
        )
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                hit_positions |= set(range(start, start + size))
                matched_ids |= set() if item_id is None else {str(item_id)}
    return len(words), len(hit_positions), sorted(hit_positions), sorted(matched_ids)


@settings(deadline=None)
@given(
    st.lists(SYMBOLS, max_size=150), st.lists(PATTERNS, min_size=1), st.integers(1, 9)
)
def test_fm_index_matches_brute_force_search(text, patterns, sample_step):
    assert suffix_array(np.array([*text, 0])).tolist() == sorted(
        range(len(text) + 1), key=lambda start: text[start:]
    )
    index = FMIndex(np.array(text, np.int64), alphabet=5, sample_step=sample_step)
    match_ranges = index.search(
        np.array([pattern + [0] * (4 - len(pattern)) for pattern in patterns])
    )
    for pattern, low, high in zip(patterns, *match_ranges):
        expected = [
            start
            for start in range(len(text))
            if text[start : start + len(pattern)] == pattern
        ]
        assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 500, "phrase_bytes": 500}])
def test_contamination_matches_reference_regardless_of_sharding(spark, sizes):
    items = [(seed, " ".join(random_words(seed, 8, 6))) for seed in range(7, 12)]
    items += [
        (1, "AB, ab"),
        (1, "one"),
        (1, "one"),
        (None, "again"),
        (2, None),
        (3, "?!"),
        (4, "trailing w0"),
    ]
    texts = (
        EDGE_CASE_TEXTS
        + ["; ".join(random_words(seed, 60, 6)).upper() for seed in range(40)]
        + ["one"]
    )
    ids = [None, 1, 1, *range(3, len(texts))]
    benchmark_df = make_benchmark(
        spark, [text for _, text in items], [item_id for item_id, _ in items]
    )
    result_df = find_contamination(
        make_documents(spark, texts, ids), benchmark_df, window=4, **sizes
    )

    rows = collect_rows(
        result_df, "doc_id", "text", "n_words", "n_hit", "spans", "item_ids"
    )
    assert [row[:2] for row in rows] == list(zip(ids, texts))
    for _, text, n_words, n_hit, spans, item_ids in rows:
        hit_positions = [
            position for span in spans for position in range(span["start"], span["end"])
        ]
        assert (
            n_words,
            n_hit,
            hit_positions,
            item_ids,
        ) == reference_contamination_search(text, items, 4)


def test_removes_only_contaminated_passage_at_end_of_long_text(spark):
    clean_text = " ".join(random_words(1, 200_000))
    passage = " ".join(random_words(2, 12))
    docs = with_clashing_columns(
        make_documents(spark, [f"{clean_text}\n{passage}. End", clean_text, None]),
        "spans",
        "N_HIT",
    )
    cleaned_df = find_contamination(docs, make_benchmark(spark, [passage]), cut=True)
    assert collect_rows(cleaned_df, "text", "n_hit") == [
        (f"{clean_text}\nEnd", 12),
        (clean_text, 0),
        (None, 0),
    ]
    assert "odd.name" in cleaned_df.columns and "Exchange" not in get_executed_plan(
        cleaned_df
    )


def test_empty_tables(spark):
    assert values(
        find_contamination(make_documents(spark, ["a b"]), make_benchmark(spark, [])),
        "n_hit",
    ) == [0]
    assert (
        collect_rows(
            find_contamination(make_documents(spark, []), make_benchmark(spark, ["a"]))
        )
        == []
    )
