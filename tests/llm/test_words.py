"""Tests for the array helpers and word splitter against pure-Python references."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm.arrays import (
    SortedHashes,
    merge_spans,
    factorize,
    row_sums,
    stable_argsort,
)
from skytally.llm.blocks import text_blocks
from skytally.llm.words import Words
from tests.llm.corpora import ascii_lower, words_of

LONG_WORDS = st.text("ab", min_size=45, max_size=52)
TEXTS = st.lists(
    st.none() | st.text("aAb \n\t\x00é😀", max_size=30) | LONG_WORDS, max_size=8
)
HASHES = st.integers(0, 2**64 - 1) | st.sampled_from([0, 1, 2**64 - 1])


@settings(deadline=None)
@given(TEXTS, st.integers(1, 7))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, size):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:], fold_case=True)
    expected = [words_of(ascii_lower(text)) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    ngrams = [
        tuple(tokens[start : start + size])
        for tokens in expected
        for start in range(len(tokens) - size + 1)
    ]
    hashes = words.gram_hashes(size)[words.room >= size].tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_removing_spans_preserves_remaining_text():
    words = Words(pa.array([" A  b\tC d\n", None, "e f", ""]), fold_case=True)
    cleaned_texts = words.texts_without(np.array([1, 4]), np.array([3, 6]))
    assert cleaned_texts.to_pylist() == [" A  d\n", None, "", ""]


@settings(deadline=None)
@given(st.sets(HASHES, max_size=30), st.lists(HASHES, max_size=10))
def test_sorted_hashes_lookup_matches_only_members(members, probes):
    sorted_members = sorted(members)
    indices = SortedHashes(np.array(sorted_members, np.uint64)).find(
        np.array(sorted_members + probes, np.uint64)
    )
    assert indices.tolist() == [
        sorted_members.index(value) if value in members else -1
        for value in sorted_members + probes
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 5) | st.integers(0, 2**62), max_size=30))
def test_stable_argsort_and_factorize_match_python_reference(values):
    array = np.array(values, np.int64)
    assert stable_argsort(array).tolist() == sorted(
        range(len(values)), key=values.__getitem__
    )
    first_indices, codes = factorize(array)
    assert first_indices[codes].tolist() == [values.index(value) for value in values]


def test_adjacent_spans_merge_only_within_a_row():
    starts, ends = merge_spans(
        np.array([5, 0, 2, 1]), np.array([7, 2, 5, 2]), np.array([0, 5, 9])
    )
    assert list(zip(starts, ends)) == [(0, 5), (5, 7)]


def test_empty_rows_sum_to_zero():
    assert row_sums(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]


def test_blocks_partition_input_and_exceed_size_limit_by_at_most_one_text():
    texts = pa.array(["a" * 5000, None, *["b" * 300] * 20])
    blocks = list(text_blocks(texts, 1000))
    assert (blocks[0].start, blocks[-1].stop) == (0, len(texts))
    assert all(
        prev_block.stop == next_block.start
        for prev_block, next_block in pairwise(blocks)
    )
    assert all(
        sum(len(text or "") for text in texts[block].to_pylist()[:-1]) < 1000
        for block in blocks
    )
