"""Tests for the Hamming index's recall guarantee and for duplicate groups against an all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from skytally.llm import linking
from skytally.llm.minhash import MultiIndex, shingle_sets
from skytally.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.helpers import collect_by_key, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    ascii_lower,
    random_words,
    with_clashing_columns,
    words_of,
)


def mutate_words(words, seed, changes):
    rng, words = random.Random(seed), list(words)
    for position in rng.sample(range(len(words)), changes):
        words[position] = f"changed{seed}"
    return words


def reference_duplicate_groups(texts, threshold_pct):
    tokenized = [words_of(ascii_lower(text)) for text in texts]
    shingles = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in tokenized
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            shingles[a]
            and labels[a] != labels[b]
            and 100 * len(shingles[a] & shingles[b])
            >= threshold_pct * len(shingles[a] | shingles[b])
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return {
        doc_id: (len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    }


@pytest.mark.parametrize(
    "index", [MultiIndex(24, 7), MultiIndex(5, 8, 2), MultiIndex(6, 3, 0)]
)
def test_signatures_within_radius_always_share_a_key(index):
    rng = np.random.default_rng(0)
    for _ in range(200):
        original = rng.integers(0, 256, index.symbols, dtype=np.uint8)
        # Worst case: as many chunks as possible exceed their error tolerance by exactly one.
        chunk_offsets = [
            rng.permutation(index.chunk_symbols)[: index.chunk_errors + 1]
            for _ in range(index.chunks)
        ]
        error_positions = rng.permutation(
            (
                chunk_offsets + np.arange(index.chunks)[:, None] * index.chunk_symbols
            ).ravel()
        )
        for n_errors, should_share_key in (
            (index.radius, True),
            (index.radius + 1, False),
        ):
            mutated = original.copy()
            mutated[error_positions[:n_errors]] += 1
            keys = index.keys(np.stack([original, mutated]))
            assert (keys[0] == keys[1]).any() == should_share_key


def test_leader_reach_covers_signatures_within_radius_of_any_member():
    index = MultiIndex(24, 7)
    signatures = np.zeros((6, index.symbols), np.uint8)
    signatures[3:, :20], signatures[4:, 20 : 20 + index.radius], signatures[5, -1] = (
        1,
        1,
        1,
    )
    leaders, reaches = index.leaders(signatures[:4])
    assert (leaders.tolist(), reaches.tolist()) == ([0] * 4, [20, 0, 0, 0])
    items = [
        bytes([*signatures[row], reach]) for row, reach in ((0, 20), (4, 0), (5, 0))
    ]
    assert index.within_reach(items)(0, np.array([1, 2])).tolist() == [True, False]


def test_hamming_distances_match_binomial_miss_rate_model():
    index = MultiIndex.for_similarity(0.85)
    word_lists = [random_words(seed, 204, 10**9) for seed in range(1000)]
    texts = [
        " ".join(part) for words in word_lists for part in (words[:189], words[15:])
    ]
    signatures = index.signatures(*shingle_sets(pa.array(texts), 5))
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    mismatch_prob = 0.15 * 255 / 256
    assert distances.mean() == pytest.approx(index.symbols * mismatch_prob, rel=0.03)
    assert distances.var() == pytest.approx(
        index.symbols * mismatch_prob * (1 - mismatch_prob), rel=0.15
    )
    assert index.miss_rate(0.85) <= 1e-5


@pytest.mark.parametrize("percent, block_bytes", [(80, 8 << 20), (85, 200_000)])
def test_groups_match_all_pairs_reference(spark, percent, block_bytes):
    base_words = random_words(1, 120)
    chain_words = random_words(2, 600)
    boundary_words = random_words(3, 104)
    texts = EDGE_CASE_TEXTS + [
        "ONE",
        "a b c d",
        "A  B\nC D",
        "a b c",
        "",
        None,
        "again " * 20,
    ]
    texts += [
        " ".join(mutate_words(base_words, seed, changes=seed % 4))
        for seed in range(160)
    ]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 400, 10)]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[: 4 + percent]),
        " ".join(boundary_words[101 - percent :]),
    ]
    random.Random(0).shuffle(texts)
    groups_df = group_near_duplicates(
        make_documents(spark, texts), percent / 100, block_bytes=block_bytes
    )
    assert collect_by_key(
        groups_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == reference_duplicate_groups(texts, percent)


def test_large_connected_component_is_partitioned_without_cross_block_comparisons(
    spark, monkeypatch
):
    captured_dfs = []
    original_join_up = linking._join_up
    monkeypatch.setattr(
        linking,
        "_join_up",
        lambda df, *args: captured_dfs.append(df) or original_join_up(df, *args),
    )
    items_df = spark.range(3000).selectExpr(
        "id", "X'616200' AS item", "0L AS group", "2 AS bytes"
    )
    compare = MultiIndex(1, 2).within_reach
    links_df = linking.find_spanning_links(
        items_df.drop("item"), items_df.select("id", "item"), compare, 3_200_000
    )
    assert 2999 <= links_df.count() < 4000
    (tiled_df,) = captured_dfs
    assert max(count for _, count in tiled_df.groupBy("tile").count().collect()) < 200


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    words = random_words(1, 50_000)
    texts = [
        " ".join(mutate_words(words, 1, 20)),
        " ".join(words),
        "same",
        "same",
        "other",
        "free",
        None,
        None,
    ]
    docs = with_clashing_columns(
        make_documents(spark, texts, [2, 1, 5, 5, 5, None, 8, 9]),
        "kept",
        "id",
        "group",
        "row",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_by_key(deduplicated_df, "doc_id", "text") == {
        1: texts[1],
        5: "same",
        None: "free",
        8: None,
        9: None,
    }


def test_handles_empty_input(spark):
    assert collect_rows(drop_near_duplicates(make_documents(spark, []))) == []
