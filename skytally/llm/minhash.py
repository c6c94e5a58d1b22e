"""Shingle sets, b-bit MinHash signatures, and index keys for joining signatures by Hamming distance.

The index follows Norouzi, Punjani and Fleet ("Fast search in Hamming space with multi-index hashing", 2012), applied to
the 8-bit symbols of Li and König's b-bit minwise hashing.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from skytally.llm.arrays import (
    factorize,
    lengths_to_offsets,
    combine_hashes,
    row_sums,
    offsets_to_row_indices,
    run_starts,
    mix_hash,
)
from skytally.llm.linking import Links
from skytally.llm.words import Words


@dataclass(frozen=True)
class MultiIndex:
    """Multi-index hashing scheme for signatures of `chunks` chunks with `chunk_symbols` symbols each.

    If two signatures differ in at most `radius` symbols, then by the pigeonhole principle some chunk has at most
    `chunk_errors` mismatches. Each chunk is indexed once per combination of that many masked positions, so the two
    signatures are guaranteed to share a key.
    """

    chunks: int
    chunk_symbols: int
    chunk_errors: int = 1

    def __post_init__(self):
        if not 0 <= self.chunk_errors < self.chunk_symbols <= 8:
            raise ValueError(
                "a chunk has one to eight symbols, and fewer errors than symbols"
            )

    @classmethod
    def for_similarity(
        cls, similarity: float, max_miss_rate: float = 1e-5
    ) -> "MultiIndex":
        """Choose an index that meets `max_miss_rate` at `similarity`, preferring longer chunks, then fewer chunks."""
        candidates = (
            cls(chunks, symbols)
            for symbols in range(8, 1, -1)
            for chunks in range(4, 192 // symbols + 1)
        )
        best_index = next(
            (
                index
                for index in candidates
                if index.miss_rate(similarity) <= max_miss_rate
            ),
            None,
        )
        if best_index is None:
            raise ValueError(
                f"a similarity of {similarity} is too low for a Hamming index"
            )
        return best_index

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def keys_per_signature(self) -> int:
        return self.chunks * math.comb(self.chunk_symbols, self.chunk_errors)

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity have signatures over `radius` apart."""
        p_mismatch = (1 - similarity) * 255 / 256
        n_symbols = self.symbols
        missed_distances = range(self.radius + 1, n_symbols + 1)
        return sum(
            math.comb(n_symbols, distance)
            * p_mismatch**distance
            * (1 - p_mismatch) ** (n_symbols - distance)
            for distance in missed_distances
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one signature row per set: an 8-bit hash of its minimum under each of `symbols` permutations."""
        elements = (shingles >> 32).astype(np.uint32) | 1
        non_empty_rows = np.flatnonzero(np.diff(offsets))
        min_hashes = np.zeros((len(offsets) - 1, self.symbols), np.uint64)
        permuted = np.empty_like(elements)
        multipliers = (
            mix_hash(np.arange(self.symbols, dtype=np.uint64)).astype(np.uint32) | 1
        )
        for symbol, multiplier in enumerate(multipliers):
            min_hashes[non_empty_rows, symbol] = np.minimum.reduceat(
                np.multiply(elements, multiplier, permuted), offsets[non_empty_rows]
            )
        return mix_hash(min_hashes).astype(np.uint8)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute one row of hashed index keys per signature."""
        padded = np.zeros((len(signatures), self.chunks, 8), np.uint8)
        padded[:, :, : self.chunk_symbols] = signatures.reshape(
            -1, self.chunks, self.chunk_symbols
        )
        masked_positions = combinations(range(self.chunk_symbols), self.chunk_errors)
        masks = np.array(
            [
                sum(0xFF << 8 * position for position in positions)
                for positions in masked_positions
            ],
            np.uint64,
        )
        masked = (padded.view("<u8") | masks).reshape(-1, self.keys_per_signature)
        return mix_hash(
            masked ^ mix_hash(np.arange(self.keys_per_signature, dtype=np.uint64))
        )

    def leaders(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Group nearby signatures using leader clustering.

        Returns each signature's leader row and each leader's cluster radius (the distance to its farthest member).
        Signatures that share the most keys become leaders first, since they are central to the largest clusters.
        """
        _, key_ids = factorize(self.keys(signatures).ravel())
        mean_collisions = (
            (np.bincount(key_ids) - 1)[key_ids]
            .reshape(len(signatures), -1)
            .mean(axis=1)
        )
        unassigned = np.argsort(-mean_collisions, kind="stable")[
            : np.count_nonzero(mean_collisions >= 0.5)
        ]
        leaders = np.arange(len(signatures))
        cluster_radii = np.zeros(len(signatures), np.uint8)
        while len(unassigned):
            distances = _hamming_distances(signatures, unassigned[0], unassigned)
            within_radius = distances <= self.radius
            leaders[unassigned[within_radius]], cluster_radii[unassigned[0]] = (
                unassigned[0],
                distances[within_radius].max(),
            )
            unassigned = unassigned[~within_radius]
        return leaders, cluster_radii

    def within_reach(self, items: Sequence[bytes]) -> Links:
        """Build a link predicate for clusters, each encoded as its leader's signature and a one-byte cluster radius.

        By the triangle inequality, two clusters are always linked if a signature in one is within `radius` of a
        signature in the other.
        """
        matrix = np.frombuffer(b"".join(items), np.uint8).reshape(len(items), -1)
        signatures = matrix[:, :-1]
        cluster_radii = matrix[:, -1].astype(np.int64)
        return (
            lambda row, other_rows: _hamming_distances(signatures, row, other_rows)
            <= self.radius + cluster_radii[row] + cluster_radii[other_rows]
        )

    def confirmed(self, items: Sequence[bytes], min_similarity: Fraction) -> Links:
        """Build a link predicate for items encoded as a signature followed by the full shingle set.

        Items are linked if their signatures are within `radius` and their exact Jaccard similarity is at least
        `min_similarity`.
        """
        signatures = np.stack(
            [np.frombuffer(item, np.uint8, self.symbols) for item in items]
        )
        sets = [np.frombuffer(item, np.uint64, offset=self.symbols) for item in items]
        sizes = np.array([len(elements) for elements in sets])
        bitsets = _shared_element_bitsets(sets)

        def is_linked(row: int, other_rows: np.ndarray) -> np.ndarray:
            link_mask = _hamming_distances(signatures, row, other_rows) <= self.radius
            candidates = other_rows[link_mask]
            intersection_sizes = np.bitwise_count(
                bitsets[candidates] & bitsets[row]
            ).sum(axis=1, dtype=np.int64)
            union_sizes = sizes[candidates] + sizes[row] - intersection_sizes
            link_mask[link_mask] = (
                intersection_sizes * min_similarity.denominator
                >= union_sizes * min_similarity.numerator
            )
            return link_mask

        return is_linked


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's `size`-word shingles, and the per-text offsets.

    A text with at least one word but fewer than `size` produces a single shingle.
    """
    words = Words(texts, fold_case=True)
    shingles = words.gram_hashes(size)
    is_shingle = words.room >= size
    short_text_starts = words.offsets[:-1][(words.counts > 0) & (words.counts < size)]
    shingles[short_text_starts], is_shingle[short_text_starts] = 0, True
    for position in range(size - 1):
        short_text_starts = short_text_starts[words.room[short_text_starts] > position]
        shingles[short_text_starts] = combine_hashes(
            shingles[short_text_starts], words.hashes[short_text_starts + position]
        )

    shingles = shingles[is_shingle]
    offsets = lengths_to_offsets(row_sums(is_shingle, words.offsets))
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = run_starts(shingles, offsets_to_row_indices(offsets))
    return shingles[is_first_occurrence], lengths_to_offsets(
        row_sums(is_first_occurrence, offsets)
    )


def _hamming_distances(
    signatures: np.ndarray, row: int, other_rows: np.ndarray
) -> np.ndarray:
    return (signatures[other_rows] != signatures[row]).sum(axis=1, dtype=np.int16)


def _shared_element_bitsets(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Encode each set as a bitset row, restricted to elements that appear in more than one set."""
    _, element_ids = factorize(np.concatenate(sets))
    is_shared = np.bincount(element_ids) > 1
    rows = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])[
        is_shared[element_ids]
    ]
    bit_positions = (np.cumsum(is_shared) - 1)[element_ids[is_shared[element_ids]]]
    width = is_shared.sum() // 64 + 1
    bitsets = np.zeros(len(sets) * width, np.uint64)
    np.add.at(
        bitsets,
        rows * width + (bit_positions >> 6),
        1 << (bit_positions & 63).view(np.uint64),
    )
    return bitsets.reshape(len(sets), width)
