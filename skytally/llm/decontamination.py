"""Detect and remove benchmark contamination in training documents.

Each task builds an FM-index over every document shard it reads, runs a backward search for all benchmark phrases,
locates the matches and merges them into spans. The documents are never shuffled.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import (
    SortedHashes,
    to_list_array,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    row_indices_at,
    offsets_to_row_indices,
    sorted_distinct,
)
from skytally.llm.blocks import Columns, annotate_in_blocks, total_text_bytes
from skytally.llm.fm_index import TERMINATOR, FMIndex
from skytally.llm.words import ALPHANUMERIC, Words
from skytally.sources.files import checkpoint

_CONTAMINATION_SCHEMA = "n_words bigint, n_hit bigint, spans array<struct<start: bigint, end: bigint>>, item_ids array<string>"
# Document separators and out-of-vocabulary words share this symbol. Vocabulary symbols are numbered after it.
_UNKNOWN_SYMBOL = TERMINATOR + 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    cut: bool = False,
    shard_bytes: int = 1 << 20,
    phrase_bytes: int = 4 << 20,
) -> DataFrame:
    """Annotate each document with the word spans that match a phrase from `benchmark` (`item_id`, `text`).

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. An item's phrases are its
    n-grams of `window` words, or the whole item if it is shorter. Adds `n_words`; `n_hit`; the merged `spans` of
    matched words, as half-open word index ranges; and the sorted `item_ids` of matching items, as strings. With `cut`,
    the spans are also removed from `text`. Texts without a match are unchanged.

    Items without words match nothing, duplicate items are listed once, and items with a null id are matched but not
    listed. The benchmark is broadcast in chunks of about `phrase_bytes`, with one pass over the documents per chunk.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    num_chunks = max(1, math.ceil(total_text_bytes(items) / phrase_bytes))
    previous_cols = [
        F.array().cast("array<struct<start: bigint, end: bigint>>"),
        F.array().cast("array<string>"),
    ]
    for chunk in range(num_chunks):
        chunk_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_chunks)) == chunk
        )
        phrases = _extract_phrases(chunk_items.toArrow(), window)
        docs = _search_phrases(
            checkpoint(docs) if chunk else docs,
            phrases,
            previous_cols,
            cut and chunk == num_chunks - 1,
            shard_bytes,
        )
        previous_cols = [F.col("spans"), F.col("item_ids")]
    return docs


def _extract_phrases(items: pa.Table, window: int) -> dict:
    """Return the distinct phrases as rows of symbols, their vocabulary, and each phrase's source items."""
    words = Words(items["text"].combine_chunks(), ALPHANUMERIC, fold_case=True)
    vocabulary = sorted_distinct(words.hashes)
    symbols = np.append(_encode_words(words, vocabulary), np.zeros(window)).astype(
        np.int32
    )
    starts = np.flatnonzero((words.room >= window) | (words.places == 0))
    ngrams = np.lib.stride_tricks.sliding_window_view(symbols, window)[starts]
    ngrams[np.arange(window) >= words.room[starts, None]] = TERMINATOR
    patterns, pattern_indices, counts = np.unique(
        ngrams, axis=0, return_inverse=True, return_counts=True
    )
    return {
        "vocabulary": vocabulary,
        "patterns": patterns,
        "item_offsets": lengths_to_offsets(counts),
        "items": row_indices_at(words.offsets, starts)[np.argsort(pattern_indices)],
        "item_ids": items["item_id"].combine_chunks(),
    }


def _search_phrases(
    docs: DataFrame,
    phrases: dict,
    previous_cols: list[Column],
    cut: bool,
    shard_bytes: int,
) -> DataFrame:
    """Search the documents for `phrases` and merge the matches with the spans and item ids in `previous_cols`."""
    broadcast_phrases = docs.sparkSession.sparkContext.broadcast(phrases)

    def search_shard(
        texts: pa.Array, previous_spans: pa.ListArray, previous_ids: pa.ListArray
    ) -> Columns:
        words = Words(texts, ALPHANUMERIC, fold_case=True)
        phrase_indices, starts, ends = _find_occurrences(words, broadcast_phrases.value)
        previous_starts, previous_ends = _to_block_spans(words, previous_spans)
        spans = merge_spans(
            np.append(starts, previous_starts),
            np.append(ends, previous_ends),
            words.offsets,
        )
        return {
            **({"text": words.texts_without(*spans)} if cut else {}),
            "n_words": words.counts,
            "n_hit": words.covered(*spans),
            "spans": words.span_lists(*spans),
            "item_ids": _extend_item_ids(
                row_indices_at(words.offsets, starts),
                phrase_indices,
                broadcast_phrases.value,
                previous_ids,
            ),
        }

    schema = f"text string, {_CONTAMINATION_SCHEMA}" if cut else _CONTAMINATION_SCHEMA
    annotated_docs = annotate_in_blocks(
        docs, search_shard, schema, shard_bytes, inputs=["text", *previous_cols]
    )
    return annotated_docs.withColumn(
        "item_ids", F.sort_array(F.array_distinct(F.array_compact("item_ids")))
    )


def _encode_words(words: Words, vocabulary: np.ndarray) -> np.ndarray:
    return SortedHashes(vocabulary).find(words.hashes) + 1 + _UNKNOWN_SYMBOL


def _find_occurrences(
    words: Words, phrases: dict
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the phrase index, start word index and exclusive end word index of every match in a shard."""
    text = np.insert(
        _encode_words(words, phrases["vocabulary"]), words.offsets[1:], _UNKNOWN_SYMBOL
    )
    index = FMIndex(text, alphabet=_UNKNOWN_SYMBOL + 1 + len(phrases["vocabulary"]))
    low, high = index.search(phrases["patterns"])
    phrase_indices = np.repeat(np.arange(len(low)), high - low)
    positions = index.locate(concat_ranges(low, high - low))
    separators_before = row_indices_at(
        words.offsets + np.arange(len(words.offsets)), positions
    )
    starts = positions - separators_before
    return (
        phrase_indices,
        starts,
        starts
        + np.count_nonzero(phrases["patterns"][phrase_indices] != TERMINATOR, axis=1),
    )


def _extend_item_ids(
    rows: np.ndarray,
    phrase_indices: np.ndarray,
    phrases: dict,
    previous_ids: pa.ListArray,
) -> pa.ListArray:
    """Extend each row's `previous_ids` with the ids of the items whose phrases matched that row."""
    rows, phrase_indices = np.unique(np.stack([rows, phrase_indices]), axis=1)
    item_counts = (
        phrases["item_offsets"][phrase_indices + 1]
        - phrases["item_offsets"][phrase_indices]
    )
    item_indices = phrases["items"][
        concat_ranges(phrases["item_offsets"][phrase_indices], item_counts)
    ]
    rows, item_indices = np.unique(
        np.stack([np.repeat(rows, item_counts), item_indices]), axis=1
    )
    rows = np.append(rows, offsets_to_row_indices(previous_ids.offsets.to_numpy()))
    ids = pa.concat_arrays(
        [phrases["item_ids"].take(item_indices), previous_ids.flatten()]
    )
    return to_list_array(
        ids.take(np.argsort(rows)),
        lengths_to_offsets(np.bincount(rows, minlength=len(previous_ids))),
    )


def _to_block_spans(words: Words, spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-document spans to block-level start and end word indices. Inverse of `Words.span_lists`."""
    doc_offsets = words.offsets[offsets_to_row_indices(spans.offsets.to_numpy())]
    starts, ends = spans.flatten().flatten()
    return doc_offsets + starts.to_numpy(), doc_offsets + ends.to_numpy()
