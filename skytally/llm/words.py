"""Vectorised tokenisation of text blocks into flat arrays, avoiding per-word Python loops."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from skytally.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    combine_hashes,
    concat_ranges,
    row_sums,
    row_indices_at,
    mix_hash,
)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 48


def byte_class(pattern: bytes) -> bytes:
    """Build a `bytes.translate` table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


class Words:
    """Tokenised texts, where a word is a maximal run of `word_bytes`. `fold_case` lowercases ASCII letters only.

    `data` holds the UTF-8 texts, each prefixed with a newline, and text `i` spans `byte_offsets[i] .. byte_offsets[i + 1]`.
    Word `j` is `data[starts[j]:ends[j]]`, and text `i` contains the words `offsets[i] .. offsets[i + 1]`.
    """

    def __init__(
        self, texts: pa.Array, word_bytes: bytes = NON_SPACE, fold_case: bool = False
    ):
        prefixed_texts = pc.binary_join_element_wise(
            "", texts.cast(pa.string()).fill_null(""), "\n"
        )
        self.texts = texts
        self.byte_offsets = lengths_to_offsets(
            pc.binary_length(prefixed_texts).to_numpy()
        )
        # Pad the buffer so that an eight-byte read is safe from any position.
        self._written = b"".join(
            [
                memoryview(prefixed_texts.buffers()[2] or b"")[: self.byte_offsets[-1]],
                b"\n" * 8,
            ]
        )
        self.data = self._written.lower() if fold_case else self._written
        self._word_bytes = word_bytes

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def _bounds(self) -> np.ndarray:
        is_word_byte = self.marks(self._word_bytes)
        return (
            (np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1)
            .reshape(-1, 2)
            .T.copy()
        )

    @property
    def starts(self) -> np.ndarray:
        return self._bounds[0]

    @property
    def ends(self) -> np.ndarray:
        return self._bounds[1]

    @cached_property
    def offsets(self) -> np.ndarray:
        return np.searchsorted(self.starts, self.byte_offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def places(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self)) - np.repeat(self.offsets[:-1], self.counts)

    @cached_property
    def room(self) -> np.ndarray:
        """The number of words remaining in the text at each word, including that word."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_slices(self.data, self.starts, self.ends)

    def marks(self, byte_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in `data` that match a `byte_class` table."""
        return np.frombuffer(self.data.translate(byte_table), bool)

    def gram_hashes(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word. Results are invalid where `room` is less than `n`."""
        if n == 1:
            return self.hashes
        half_hashes = self.gram_hashes((n + 1) // 2)
        return combine_hashes(half_hashes, np.roll(half_hashes, -(n // 2)))

    def span_lists(
        self, starts: np.ndarray, ends: np.ndarray, **fields: np.ndarray | pa.Array
    ) -> pa.ListArray:
        """Group the block's sorted word spans into one list per text, with `start` and `end` relative to that text."""
        base_offsets = self.offsets[row_indices_at(self.offsets, starts)]
        spans = pa.StructArray.from_arrays(
            [starts - base_offsets, ends - base_offsets, *fields.values()],
            ["start", "end", *fields],
        )
        return to_list_array(spans, np.searchsorted(starts, self.offsets))

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the words in each text that are covered by the sorted, disjoint spans."""
        return row_sums(ends - starts, np.searchsorted(starts, self.offsets))

    def texts_without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the original texts with the sorted, disjoint word spans and their trailing separators removed."""
        text_ends = self.byte_offsets[row_indices_at(self.offsets, starts) + 1]
        byte_starts = self.starts[starts]
        byte_ends = np.minimum(np.append(self.starts, len(self.data))[ends], text_ends)
        boundaries = np.concatenate(
            [
                [0],
                np.column_stack([byte_starts, byte_ends]).ravel(),
                self.byte_offsets[-1:],
            ]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        keep_mask[self.byte_offsets[:-1]] = False
        lengths = (
            np.diff(self.byte_offsets)
            - 1
            - row_sums(byte_ends - byte_starts, np.searchsorted(starts, self.offsets))
        )
        filtered_texts = to_binary_array(
            np.frombuffer(self._written, np.uint8, len(keep_mask))[keep_mask],
            lengths_to_offsets(lengths),
        )
        return pc.if_else(self.texts.is_valid(), filtered_texts.view(pa.string()), None)


def hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each slice. `data` must extend at least eight bytes past the last slice."""
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = mix_hash(uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        hashes[pending] = mix_hash(
            hashes[pending]
            ^ (
                uint64_windows[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
        )
        pending = pending[remaining_bytes > 8]
    hashes[pending] = [
        xxhash.xxh3_64_intdigest(data[start:end])
        for start, end in zip(starts[pending], ends[pending])
    ]
    return combine_hashes(hashes, lengths.view(np.uint64))


def extract_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
    lengths = ends - starts
    return to_binary_array(
        np.frombuffer(data, np.uint8)[concat_ranges(starts, lengths)],
        lengths_to_offsets(lengths),
    )
