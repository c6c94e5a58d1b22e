"""Remove repeated passages, detected with fixed-block anchors.

Documents are split into half-window blocks, the *anchors*, so every window contains a complete anchor. Then:

1. Shards send their anchors, and a probe for the block-sized n-gram at every word, to their hash buckets.
2. Buckets index the anchors and return the probes that match an anchor, excluding self-matches.
3. Shards extend each hit in both directions to the surrounding windows and send their fingerprints.
4. Buckets return the first occurrence of every window that occurs more than once.
5. Shards chain the confirmed windows into maximal repeats and remove them.

Occurrences are compared only with the first one, never pairwise, so the work is linear even if a passage appears in
every document. A probe costs four bytes of shuffle; positions are shuffled only for the windows around hits.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skytally.llm.arrays import (
    SortedHashes,
    merge_spans,
    factorize,
    combine_hashes,
    concat_ranges,
    row_indices_at,
    run_offsets,
    mix_hash,
    sorted_distinct,
)
from skytally.llm.shards import (
    Shards,
    hash_to_bucket,
    packet_schema,
    build_packets,
    truncate_hashes,
    unpack_packets,
)
from skytally.llm.words import Words

_PROBES_SCHEMA = packet_schema(key="int") + ", are_anchors boolean"
_HITS_SCHEMA = packet_schema(key="int")
_WINDOWS_SCHEMA = packet_schema(
    fingerprint="bigint", doc_id="bigint", position="int", recurs="boolean"
)
_SOURCES_SCHEMA = packet_schema(position="int", doc_id="bigint", shift="int")
_OUTPUT_SCHEMA = "n_words bigint, n_removed bigint, repeats array<struct<start: bigint, end: bigint, source_doc_id: bigint>>"
_MAX_DOC_ID = np.iinfo(np.int64).max


def remove_repeats(
    docs: DataFrame, window: int = 20, shard_bytes: int | None = None
) -> DataFrame:
    """Remove from `text` every word covered by an n-gram of `window` words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. Earlier means in a document with a smaller `doc_id`, or
    at a lower position in the same one. N-grams are matched against the input, so the first occurrence of each is kept
    unless other repeats cover it. A text without repeats is returned unchanged, even if it is null.

    Adds `n_words` (before removal), `n_removed` and `repeats`: half-open spans of word indices, each with the document
    where it first occurs. Null ids sort last, and rows with the same id are ordered by text, so a duplicate row is
    treated like any other repeat. Windows are compared by fingerprint, with an error rate of about one in 10^13.
    """
    shards = Shards(docs, shard_bytes)
    processor = _ShardProcessor(window, buckets=shards.count)
    probes = shards.grouped.applyInArrow(
        lambda key, shard: processor.probe(key[0].as_py(), shard), _PROBES_SCHEMA
    )
    hits = probes.groupBy("target").applyInArrow(_match_anchors, _HITS_SCHEMA)
    windows = shards.grouped.cogroup(hits.groupBy("target")).applyInArrow(
        lambda key, shard, packets: processor.extend(key[0].as_py(), shard, packets),
        _WINDOWS_SCHEMA,
    )
    sources = windows.groupBy("target").applyInArrow(
        _find_first_occurrences, _SOURCES_SCHEMA
    )
    cleaned = shards.grouped.cogroup(sources.groupBy("target")).applyInArrow(
        lambda shard, packets: processor.cut(shard, packets),
        shards.result_schema(_OUTPUT_SCHEMA),
    )
    return shards.restored(cleaned)


@dataclass(frozen=True)
class _ShardProcessor:
    """The per-shard processing steps. A position is a word's index in the shard, whose rows are in corpus order."""

    window: int
    buckets: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def probe(self, shard_id: int, shard: pa.Table) -> pa.Table:
        words = Words(shard["text"].combine_chunks())
        keys = truncate_hashes(words.gram_hashes(self.block), self.buckets)
        is_full_block = words.room >= self.block
        is_aligned = words.places % self.block == 0
        packet_tables = []
        for are_anchors in (True, False):
            probe_keys = _keep_at_most_two_copies(
                keys[is_full_block & (is_aligned == are_anchors)]
            )
            packets = build_packets(
                shard_id, probe_keys >> 32, key=probe_keys.astype(np.int32)
            )
            packet_tables.append(
                packets.append_column(
                    "are_anchors", pa.array(np.full(len(packets), are_anchors))
                )
            )
        return pa.concat_tables(packet_tables)

    def extend(self, shard_id: int, shard: pa.Table, hits: pa.Table) -> pa.Table:
        _, words, doc_ids = _sort_and_tokenize_shard(shard)
        bucket_ids, keys = unpack_packets(hits, "key")
        hit_keys = SortedHashes(
            sorted_distinct(_rehash_keys(bucket_ids << 32 | keys.view(np.uint32)))
        )
        block_hashes = words.gram_hashes(self.block)
        hit_positions = np.flatnonzero(
            hit_keys.find(_rehash_keys(truncate_hashes(block_hashes, self.buckets)))
            >= 0
        )

        span_starts, span_ends = merge_spans(
            np.maximum(hit_positions - self.block + 1, 0),
            hit_positions + 1,
            np.array([0, len(words)]),
        )
        starts = concat_ranges(span_starts, span_ends - span_starts)
        starts = starts[words.room[starts] >= self.window]
        prefix_hashes = block_hashes[starts]
        suffix_hashes = block_hashes[starts + self.window - self.block]
        fingerprints = combine_hashes(prefix_hashes, suffix_hashes)
        first_indices, codes = factorize(fingerprints)
        return build_packets(
            shard_id,
            hash_to_bucket(
                combine_hashes(
                    suffix_hashes[first_indices], prefix_hashes[first_indices]
                ),
                self.buckets,
            ),
            fingerprint=fingerprints[first_indices].view(np.int64),
            doc_id=doc_ids[row_indices_at(words.offsets, starts[first_indices])],
            position=starts[first_indices].astype(np.int32),
            recurs=np.bincount(codes) > 1,
        )

    def cut(self, shard: pa.Table, sources: pa.Table) -> pa.Table:
        shard, words, doc_ids = _sort_and_tokenize_shard(shard)
        starts, source_ids, source_positions = self._repeated_windows(
            words, doc_ids, sources
        )
        ranks = np.arange(len(starts))
        chain_offsets = run_offsets(
            starts - ranks,
            source_positions - ranks,
            source_ids,
            row_indices_at(words.offsets, starts),
        )
        span_starts = starts[chain_offsets[:-1]]
        span_ends = starts[chain_offsets[1:] - 1] + self.window
        source_ids = source_ids[chain_offsets[:-1]]
        removed_spans = merge_spans(span_starts, span_ends, words.offsets)
        result = {
            "rest": shard["rest"],
            "text": words.texts_without(*removed_spans),
            "n_words": words.counts,
            "n_removed": words.covered(*removed_spans),
            "repeats": words.span_lists(
                span_starts,
                span_ends,
                source_doc_id=pa.array(source_ids, mask=source_ids == _MAX_DOC_ID),
            ),
        }
        return pa.table(result)

    def _repeated_windows(
        self, words: Words, doc_ids: np.ndarray, sources: pa.Table
    ) -> tuple[np.ndarray, ...]:
        """Return the positions of repeated windows, with the document id and position of their first occurrence."""
        _, query_positions, source_ids, shifts = unpack_packets(
            sources, "position", "doc_id", "shift"
        )
        fingerprints = words.gram_hashes(self.window)
        query_fingerprints, first_indices = np.unique(
            fingerprints[query_positions], return_index=True
        )
        match_indices = SortedHashes(query_fingerprints).find(fingerprints)
        starts = np.flatnonzero((match_indices >= 0) & (words.room >= self.window))
        source_indices = first_indices[match_indices[starts]]
        source_ids = source_ids[source_indices]
        source_positions = (query_positions + shifts)[source_indices]
        is_duplicate = (
            source_ids != doc_ids[row_indices_at(words.offsets, starts)]
        ) | (source_positions != starts)
        return (
            starts[is_duplicate],
            source_ids[is_duplicate],
            source_positions[is_duplicate],
        )


def _match_anchors(bucket: tuple[pa.Scalar], probes: pa.Table) -> pa.Table:
    """Return the probes that match an anchor. Anchors are also probes, so a single match is ignored as a self-match."""
    shard_ids, keys = unpack_packets(probes, "key")
    _, anchors = unpack_packets(probes.filter(probes["are_anchors"]), "key")
    anchor_indices = SortedHashes(sorted_distinct(_rehash_keys(anchors))).find(
        _rehash_keys(keys)
    )
    hits = np.flatnonzero(anchor_indices >= 0)
    hits = hits[np.bincount(anchor_indices[hits])[anchor_indices[hits]] > 1]
    return build_packets(bucket[0].as_py(), shard_ids[hits], key=keys[hits])


def _find_first_occurrences(bucket: tuple[pa.Scalar], windows: pa.Table) -> pa.Table:
    """Find the first occurrence of each repeated window.

    A shard sends each window once and no document spans shards, so the minimum `doc_id` identifies it.
    """
    shard_ids, fingerprints, doc_ids, positions, repeats_in_shard = unpack_packets(
        windows, "fingerprint", "doc_id", "position", "recurs"
    )
    first_indices, codes = factorize(fingerprints)
    min_doc_ids = np.full(len(first_indices), _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    min_doc_indices = np.flatnonzero(doc_ids == min_doc_ids[codes])
    first_indices[codes[min_doc_indices]] = min_doc_indices
    repeat_indices = np.flatnonzero(repeats_in_shard | (np.bincount(codes)[codes] > 1))
    source_indices = first_indices[codes[repeat_indices]]
    # Unlike the source's absolute position, its relative offset is constant along a passage, so it compresses very well.
    shifts = positions[source_indices] - positions[repeat_indices]
    return build_packets(
        bucket[0].as_py(),
        shard_ids[repeat_indices],
        position=positions[repeat_indices],
        doc_id=doc_ids[source_indices],
        shift=shifts,
    )


def _sort_and_tokenize_shard(shard: pa.Table) -> tuple[pa.Table, Words, np.ndarray]:
    shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return (
        shard,
        Words(shard["text"].combine_chunks()),
        shard["doc_id"].fill_null(_MAX_DOC_ID).to_numpy(),
    )


def _keep_at_most_two_copies(keys: np.ndarray) -> np.ndarray:
    """Sort the keys and keep at most two copies of each, which is enough to detect duplicates."""
    keys = np.sort(keys)
    return np.append(keys[:2], keys[2:][keys[2:] != keys[:-2]])


def _rehash_keys(keys: np.ndarray) -> np.ndarray:
    return mix_hash(keys.astype(np.uint64))
