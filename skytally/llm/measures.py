"""Count-based text quality measures. Words are split on ASCII whitespace, and lines on line feeds."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skytally.llm.arrays import (
    factorize,
    combine_hashes,
    row_sums,
    offsets_to_row_indices,
)
from skytally.llm.words import NON_SPACE, Words, byte_class

_NON_NEWLINE = byte_class(rb"[^\n]")


class Measures:
    """Measures for a batch of texts, looked up by name. Each is computed on first access and cached."""

    def __init__(self, texts: pa.Array, cache: dict[str, np.ndarray] | None = None):
        self.texts = texts.fill_null("")
        self._known = cache or {}

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._known:
            self._known[name] = MEASURES[name](self)
        return self._known[name]

    def only(self, mask: np.ndarray) -> "Measures":
        """Return the measures for the texts selected by `mask`, avoiding further computation on the rest."""
        if mask.all():
            return self
        return Measures(
            self.texts.filter(mask),
            {name: values[mask] for name, values in self._known.items()},
        )

    @cached_property
    def words(self) -> Words:
        return Words(self.texts)

    @cached_property
    def lines(self) -> tuple[Words, np.ndarray]:
        """The lines and a mask of the non-blank ones."""
        lines = Words(self.texts, _NON_NEWLINE)
        return lines, np.logical_or.reduceat(lines.marks(NON_SPACE), lines.starts)


def _make_byte_counter(pattern: bytes) -> Callable[[Measures], np.ndarray]:
    lookup_table = byte_class(pattern)
    return lambda measures: row_sums(
        measures.words.marks(lookup_table), measures.words.byte_offsets
    )


def _make_match_counter(pattern: str) -> Callable[[Measures], np.ndarray]:
    return (
        lambda measures: pc.count_substring_regex(measures.texts, pattern)
        .to_numpy()
        .astype(np.int64)
    )


def _count_lines(measures: Measures) -> np.ndarray:
    lines, is_non_blank = measures.lines
    return row_sums(is_non_blank, lines.offsets)


def _count_duplicate_lines(measures: Measures) -> np.ndarray:
    lines, is_non_blank = measures.lines
    first_indices, _ = factorize(
        combine_hashes(
            offsets_to_row_indices(lines.offsets).view(np.uint64), lines.hashes
        )
    )
    is_duplicate = is_non_blank.copy()
    is_duplicate[first_indices] = False
    return row_sums(is_duplicate, lines.offsets)


def _count_repeated_words(measures: Measures) -> np.ndarray:
    words = measures.words
    trigram_starts = np.flatnonzero(words.room >= 3)
    _, trigram_ids = factorize(
        combine_hashes(
            offsets_to_row_indices(words.offsets).view(np.uint64), words.gram_hashes(3)
        )[trigram_starts]
    )
    in_repeated_trigram = np.zeros(len(words), bool)
    in_repeated_trigram[
        trigram_starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    return row_sums(in_repeated_trigram, words.offsets)


# In UTF-8, each code point has exactly one byte outside 0x80 to 0xBF.
MEASURES: dict[str, Callable[[Measures], np.ndarray]] = {
    "n_words": lambda measures: measures.words.counts,
    "word_chars": _make_byte_counter(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": _make_byte_counter(rb"[#*$%&|<>]"),
    "n_digits_and_marks": _make_byte_counter(rb"[!-@\[-`{-~]"),
    "n_capitals": _make_byte_counter(rb"[A-Z]"),
    "n_replacement_chars": _make_match_counter("�"),
    "n_lines": _count_lines,
    "n_bullet_lines": _make_match_counter(r"\n[ \t]*[-*\x{2022}] "),
    "n_ellipsis_lines": _make_match_counter(r"(?m)(\.\.\.|\x{2026})[ \t\r]*$"),
    # Non-blank lines that duplicate an earlier line in the same text.
    "n_dup_lines": _count_duplicate_lines,
    # Words covered by a trigram that repeats within the text, including its first occurrence.
    "n_repeat_words": _count_repeated_words,
}
