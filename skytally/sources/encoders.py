"""Sentence encoders. Any object with a `name`, a `dimension` and a `load` method can be used as an encoder."""

import hashlib
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Protocol

import numpy as np

from skytally.schemas import EMBEDDING_DIMENSION

Model = Callable[[Sequence[str]], np.ndarray]
"""A callable that returns one embedding row per input text."""

_HASHES_PER_TERM = 8


class ModelMismatchError(ValueError):
    """Raised on an attempt to mix or compare embeddings with different models or dimensions."""


class Encoder(Protocol):
    """A lightweight model descriptor that is sent to the executors, which then load the model."""

    name: str
    dimension: int

    def load(self) -> Model: ...


@dataclass(frozen=True)
class SentenceTransformerEncoder:
    """A pretrained sentence model. The executors need the `sentence-transformers` package and the model's files."""

    name: str = "all-MiniLM-L6-v2"
    dimension: int = EMBEDDING_DIMENSION

    def load(self) -> Model:
        try:
            from sentence_transformers import SentenceTransformer
        except ImportError as error:
            raise ImportError(
                "install sentence-transformers on the executors, or use HashingEncoder"
            ) from error
        return SentenceTransformer(self.name).encode


@dataclass(frozen=True)
class HashingEncoder:
    """A deterministic feature hashing encoder with no model files. Similarity reflects shared unigrams and bigrams."""

    name = "hashing"
    dimension: int = EMBEDDING_DIMENSION

    def load(self) -> Model:
        return lambda texts: np.stack([self._encode(text) for text in texts])

    def _encode(self, text: str) -> np.ndarray:
        words = re.findall(r"\w+", text.lower())
        terms = [
            (term, _HASHES_PER_TERM)
            for term in (*words, *map(" ".join, pairwise(words)))
        ]
        # Hash the raw text to distinguish texts with the same words. Its odd hash count guarantees a nonzero vector.
        terms.append((f"={text}", _HASHES_PER_TERM - 1))
        digests = b"".join(
            hashlib.shake_128(term.encode()).digest(4 * num_hashes)
            for term, num_hashes in terms
        )
        buckets, signs = np.divmod(
            np.frombuffer(digests, "<u4") % (2 * self.dimension), 2
        )
        return np.bincount(buckets, weights=signs * 2.0 - 1, minlength=self.dimension)
