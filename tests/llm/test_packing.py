"""Tests for tokenization against the tokenizers library and for bin-packing bounds and lossless round trips."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skytally.llm.linear_grouping import solve_configuration_lp, pack_bins
from skytally.llm.packing import assemble_sequences, pack_documents
from skytally.llm.queries import TOKENIZER_FILE, tokenizer_file
from skytally.llm.tokenizing import Encoder
from tests.helpers import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    with_clashing_columns,
)

FRAGMENTS = [
    *"aSt.,'!1 \n\x0b\x1c\x85 ̸́Σİ😀<|=",
    "'ll",
    "'S",
    "don't",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.mark.parametrize(
    "name, is_word_wise", [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_ids_match_reference_tokenizer(name, is_word_wise):
    tokenizer_json = tokenizer_file(name).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json, memory_words=50)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.is_word_wise == is_word_wise

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_ids_match()


@settings(deadline=None)
@given(st.lists(st.integers(1, 100), max_size=200), st.integers(1, 30))
def test_packs_all_items_without_empty_or_overfull_bins(lengths, n_groups):
    bin_loads = np.bincount(
        pack_bins(np.array(lengths, np.int64), 100, n_groups), lengths
    )
    assert (
        bin_loads.sum() == sum(lengths) and ((0 < bin_loads) & (bin_loads <= 100)).all()
    )


def test_packs_large_items_optimally_where_best_fit_decreasing_needs_70_bins():
    assert pack_bins(np.repeat([44, 28], [60, 120]), 100, groups=18).max() + 1 == 60


def test_configuration_lp_satisfies_capacity_and_demand():
    sizes = np.array([26, 30, 44, 70, 90])
    demand = np.array([10, 25, 10, 15, 5])
    configurations, bin_counts = solve_configuration_lp(sizes, demand, 100)
    assert (np.append(sizes, 0)[configurations].sum(axis=1) <= 100).all()
    assert [
        bin_counts @ (configurations == size_idx).sum(axis=1) for size_idx in range(5)
    ] == pytest.approx(demand, abs=0.01)
    assert bin_counts.sum() == pytest.approx(30, abs=0.01)


def test_packing_is_near_optimal_for_lognormal_lengths():
    lengths = (
        np.random.default_rng(0).lognormal(6.5, 1.0, 8000).astype(np.int64) % 4096 + 1
    )
    assert (
        pack_bins(lengths, 4096, groups=256).max() + 1 <= 1.003 * lengths.sum() / 4096
    )


def test_documents_round_trip_through_packed_sequences(spark):
    texts = (
        EDGE_CASE_TEXTS
        + [" ".join(random_words(seed, seed % 30)) for seed in range(150)]
        + ["a " * 63, "a " * 64]
    )
    docs = with_clashing_columns(make_documents(spark, texts), "length", "lot", "ids")
    packed_df = pack_documents(
        docs, tokenizer_file(TOKENIZER_FILE), end_id=1, capacity=64, lot_bytes=15_000
    )

    sequence_rows = collect_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    sequences = {seq_id: np.frombuffer(ids, "<u4") for seq_id, ids in sequence_rows}
    restored = [[] for _ in texts]
    for doc_id, piece, start, length, _, sequence_id, offset in sorted(
        collect_rows(packed_df)
    ):
        assert start == len(restored[doc_id]) == 64 * piece
        restored[doc_id] += sequences[sequence_id][offset : offset + length].tolist()
    tokenizer = Tokenizer.from_file(str(tokenizer_file(TOKENIZER_FILE)))
    assert restored == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert max(map(len, sequences.values())) == 64
    assert (
        sum(map(len, restored))
        == sum(map(len, sequences.values()))
        > 0.97 * 64 * len(sequences)
    )


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    docs = make_documents(spark, ["a", "a", None], [7, 7, None])
    packed_df = pack_documents(docs, tokenizer_file(TOKENIZER_FILE), end_id=1)
    assert sorted(collect_rows(packed_df, "offset", "doc_id", "length")) == [
        (0, 7, 2),
        (2, 7, 2),
        (4, None, 1),
    ]
    assert (
        collect_rows(
            pack_documents(docs.limit(0), tokenizer_file(TOKENIZER_FILE), end_id=1)
        )
        == []
    )
