"""Marginalise over all subword segmentations of each word (Kudo, "Subword regularization", 2018)."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from skytally.llm.arrays import (
    SortedHashes,
    offsets_to_row_indices,
    run_offsets,
    mix_hash,
    stable_argsort,
)
from skytally.llm.words import Words

# `Words` prefixes each text with a line feed, which is used here in place of SentencePiece's word-start marker.
_WORD_START, _WORD_START_MARK = b"\n", "▁"


def read_vocabulary(path: str | Path) -> dict[bytes, float]:
    """Load the pieces of a SentencePiece model that do not cross word boundaries, with their probabilities.

    Unigram scores are log probabilities. BPE scores are negative merge ranks, converted to probabilities using Zipf's
    law. Every byte is added as a fallback piece, at least as likely as the rarest piece, so any word can be segmented.
    """
    model = SentencePieceProcessor(model_file=str(path))
    special_checks = model.is_control, model.is_unknown, model.is_unused, model.is_byte
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array(model.get_score(ids))
    scores_are_ranks = np.array_equal(scores, scores.round())
    weights = (
        1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        if scores_are_ranks
        else np.exp(scores)
    )

    pieces = defaultdict(float, {bytes([byte]): weights.min() for byte in range(256)})
    for piece, weight in zip(model.id_to_piece(ids), weights):
        if "\n" not in piece and _WORD_START_MARK not in piece[1:]:
            pieces[
                piece.encode().replace(_WORD_START_MARK.encode(), _WORD_START)
            ] += weight
    total = sum(pieces.values())
    return {piece: weight / total for piece, weight in pieces.items()}


class PieceTrie:
    """An array-backed byte trie of pieces, supporting vectorised traversal from many positions. Node 0 is the root."""

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = dict.fromkeys(
            piece[:length] for piece in pieces for length in range(len(piece) + 1)
        )
        nodes = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        transitions = mix_hash(
            np.array(
                [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes if prefix],
                np.uint64,
            )
        )
        order = np.argsort(transitions)
        self._steps = SortedHashes(transitions[order])
        self._node_after = order + 1
        self._piece_at = np.full(len(nodes), -1)
        self._piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))

    def matches(self, data: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
        """Return the start, end and id of every piece in `data[:size]`. A word-start marker must follow that slice."""
        starts = np.arange(size)
        nodes = np.zeros(size, np.int64)
        results = []
        while len(starts):
            transitions = self._steps.find(
                mix_hash((nodes << 8 | data[starts + len(results)]).view(np.uint64))
            )
            active = np.flatnonzero(transitions >= 0)
            starts = starts[active]
            nodes = self._node_after[transitions[active]]
            terminal = np.flatnonzero(self._piece_at[nodes] >= 0)
            results.append(
                (
                    starts[terminal],
                    starts[terminal] + len(results) + 1,
                    self._piece_at[nodes[terminal]],
                )
            )
        return tuple(map(np.concatenate, zip(*results)))


class Lattice:
    """A segmentation lattice for one or more words, with a node per byte boundary and an edge per matching piece."""

    def __init__(self, words: pa.Array, trie: PieceTrie, log_probabilities: np.ndarray):
        packed_words = Words(words.view(pa.string()))
        offsets = packed_words.byte_offsets
        starts, ends, self._pieces = trie.matches(
            np.frombuffer(packed_words.data, np.uint8), offsets[-1]
        )
        self._words = offsets_to_row_indices(offsets)[starts]
        self._from, self._to = starts + self._words, ends + self._words
        self._first = offsets[:-1] + np.arange(len(words))
        self._last = offsets[1:] + np.arange(len(words))
        self._weights = log_probabilities[self._pieces]
        self._vocabulary_size = len(log_probabilities)

    def log_marginals(self) -> np.ndarray:
        """Return the natural log of each word's marginal probability over all segmentations."""
        return self._forward()[self._last]

    def expected_uses(self, word_counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count, weighted by `word_counts`, using the forward-backward algorithm."""
        forward = self._forward()
        backward = self._sweep(
            self._to, self._from, self._last[self._words] - self._from
        )
        posteriors = np.exp(
            forward[self._from]
            + self._weights
            + backward[self._to]
            - forward[self._last][self._words]
        )
        return np.bincount(
            self._pieces, posteriors * word_counts[self._words], self._vocabulary_size
        )

    def _forward(self) -> np.ndarray:
        return self._sweep(self._from, self._to, self._to - self._first[self._words])

    def _sweep(
        self, sources: np.ndarray, targets: np.ndarray, depths: np.ndarray
    ) -> np.ndarray:
        """Compute the log-sum-exp over all paths to each node. Nodes at the same depth are batched across all words."""
        log_sums = np.zeros(self._last[-1] + 1)
        order = stable_argsort(depths * len(log_sums) + targets)
        sources = sources[order]
        weights = self._weights[order]
        edge_offsets = run_offsets(targets[order])
        nodes = targets[order[edge_offsets[:-1]]]
        for low, high in pairwise(run_offsets(depths[order[edge_offsets[:-1]]])):
            incoming_edges = slice(edge_offsets[low], edge_offsets[high])
            path_scores = log_sums[sources[incoming_edges]] + weights[incoming_edges]
            log_sums[nodes[low:high]] = np.logaddexp.reduceat(
                path_scores, edge_offsets[low:high] - edge_offsets[low]
            )
        return log_sums
