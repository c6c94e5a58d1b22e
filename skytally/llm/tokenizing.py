"""Encode texts to token ids with a `tokenizers` file, caching words to avoid re-encoding them."""

import json

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from skytally.llm.arrays import factorize, lengths_to_offsets, concat_ranges
from skytally.llm.words import Words, byte_class, hash_slices, extract_slices

# Preprocessing config of lowercasing BPE tokenizers with end-of-word markers. With it, no token spans whitespace or
# a letter-to-punctuation boundary, so a text's token ids are the concatenated ids of its parts.
_WORDWISE_TOKENIZER_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_LETTER = byte_class(rb"[A-Za-z]")
_PUNCTUATION = byte_class(rb"[!-/:;?]")
_WORDS_PER_CALL = 256


class Encoder:
    """Produces exactly the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, for any tokenizer.

    If the tokenizer encodes words independently, the token ids of about `memory_words` words are cached.
    """

    def __init__(self, tokenizer_json: str, memory_words: int = 2_000_000):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._memory_words = memory_words
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.is_word_wise = _encodes_words_independently(json.loads(tokenizer_json))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self.is_word_wise:
            encodings = self._tokenizer.encode_batch_fast(
                texts.fill_null("").to_pylist(), add_special_tokens=False
            )
            token_ids = pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
            )
            return token_ids.values.to_numpy(), token_ids.offsets.to_numpy().astype(
                np.int64
            )
        words = Words(texts)
        starts, ends = _split_at_punctuation(words)
        hashes = hash_slices(words.data, starts, ends)
        first_indices, codes = factorize(hashes)
        entries = self._entries(
            words.data,
            starts[first_indices],
            ends[first_indices],
            hashes[first_indices],
        )
        cache_offsets = self._offsets[entries]
        lengths = (self._offsets[entries + 1] - cache_offsets)[codes]
        text_offsets = lengths_to_offsets(lengths)[
            np.searchsorted(starts, words.byte_offsets)
        ]
        return self._ids[concat_ranges(cache_offsets[codes], lengths)], text_offsets

    def _forget(self) -> None:
        # The maximum hash is a sentinel that keeps every binary search result in bounds.
        self._hashes, self._entry_of_hash = np.array([~np.uint64(0)]), np.zeros(
            1, np.int32
        )
        self._ids, self._offsets = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _entries(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Return the cache entry indices of the given distinct words, encoding and caching any misses."""
        if len(self._hashes) > self._memory_words:
            self._forget()
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        entries = np.empty(len(hashes), np.int32)
        entries[order] = self._entry_of_hash[positions]
        is_miss = self._hashes[positions] != hashes[order]
        misses = order[is_miss]
        positions = positions[is_miss]
        entries[misses] = len(self._offsets) - 1 + np.arange(len(misses))
        self._hashes = np.insert(self._hashes, positions, hashes[misses])
        self._entry_of_hash = np.insert(self._entry_of_hash, positions, entries[misses])
        self._remember(
            extract_slices(data, starts[misses], ends[misses])
            .view(pa.string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        return entries

    def _remember(self, words: list[str]) -> None:
        id_chunks = [self._ids]
        lengths = np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            id_chunks.append(np.array(encoding.ids, np.uint32))
            lengths[start : start + len(batch)] = np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            )
        self._ids = np.concatenate(id_chunks)
        self._offsets = np.append(self._offsets, self._offsets[-1] + np.cumsum(lengths))


def _split_at_punctuation(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the words' byte ranges, split where punctuation follows a letter, which greatly reduces cardinality."""
    split_points = (
        np.flatnonzero(words.marks(_LETTER)[:-1] & words.marks(_PUNCTUATION)[1:]) + 1
    )
    return np.sort(np.append(words.starts, split_points), kind="stable"), np.sort(
        np.append(words.ends, split_points), kind="stable"
    )


def _encodes_words_independently(config: dict) -> bool:
    added_tokens = config["added_tokens"]
    contents = Words(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    return (
        all(
            config[step] == expected
            for step, expected in _WORDWISE_TOKENIZER_CONFIG.items()
        )
        and extract_slices(contents.data, *_split_at_punctuation(contents))
        .view(pa.string())
        .equals(contents.texts)
        and not any(token["single_word"] for token in added_tokens)
        and not config["model"].get("dropout")
    )
