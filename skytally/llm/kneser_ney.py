"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998).

Text is normalised to lowercase letters, with each run of other characters collapsed to one space. An n-gram packs up
to four 16-bit symbols into an integer, with the last symbol in the lowest bits, so its context can be extracted with a
shift and its lower-order n-grams with a mask.

A log probability is stored as a sum of *terms*. Each observed context adds the log of its back-off weight, and each
observed n-gram adds the log ratio of its probability to its back-off estimate. A model can therefore be split into
arbitrary chunks whose scores sum to the full model's score.
"""

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.arrays import factorize, lengths_to_offsets, row_sums, mix_hash
from skytally.llm.words import Words
from skytally.sources.files import checkpoint

ORDER = 4
_BITS, _SPACE = 16, ord(" ")
_MASKS = [np.uint64((1 << _BITS * order) - 1) for order in range(ORDER + 1)]
_SPACES = np.uint64(sum(_SPACE << _BITS * position for position in range(ORDER)))
_UNIFORM_PROBABILITY = 1 / (1 << _BITS)

# Sorted n-gram hashes and their terms, followed by sorted context hashes and their terms.
Tables = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Models:
    """Model `terms` for all languages, kept in Spark, and n-gram counts by language. Iterates over language names."""

    terms: DataFrame
    sizes: dict[str, int]
    max_entries: int

    def __iter__(self) -> Iterator[str]:
        return iter(self.sizes)

    def parts(self) -> Iterator[dict[str, Tables]]:
        """Collect lookup tables by language, in chunks of at most `max_entries` n-grams.

        Every term is in exactly one chunk. Languages occupy consecutive ranges, so a language is split only if it
        crosses a chunk boundary. Always yields at least one chunk.
        """
        offsets = list(accumulate(self.sizes.values(), initial=0))
        lang_position = F.array_position(
            F.lit(list(self)).cast("array<string>"), F.col("lang")
        ).cast("int")
        start, end = (
            F.get(F.lit(offsets), index) for index in (lang_position - 1, lang_position)
        )
        slot = start + F.pmod(F.xxhash64("key"), end - start)
        # Hashing is only approximately uniform, so leave headroom in each range and split any that still overflows.
        step = math.ceil(0.99 * self.max_entries)
        for range_start in range(0, max(offsets[-1], 1), step):
            terms = (
                self.terms.where(slot.between(range_start, range_start + step - 1))
                .toArrow()
                .to_pandas()
            )
            chunk_ids = (
                terms.groupby("is_context").cumcount().to_numpy() // self.max_entries
            )
            for chunk_id in range(chunk_ids.max(initial=0) + 1):
                yield {
                    lang: _build_lookup_tables(rows)
                    for lang, rows in terms[chunk_ids == chunk_id].groupby("lang")
                }


def character_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol and each text's offset into that array. Texts must be valid UTF-8."""
    words = Words(texts)
    # The line feed that precedes the next text also terminates this text's last word.
    offsets = lengths_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy() + 1)
    code_points = np.frombuffer(
        words.data.decode().encode("utf-32-le"), np.int32, offsets[-1], offset=4
    )
    symbol_lookup = np.bincount(code_points).astype(bool).astype(np.uint16)
    distinct_code_points = np.flatnonzero(symbol_lookup)
    symbol_lookup[distinct_code_points] = [
        _encode_character(chr(code_point)) for code_point in distinct_code_points
    ]

    symbols = symbol_lookup[code_points]
    is_letter = symbols != _SPACE
    keep_mask = is_letter | np.roll(is_letter, 1)
    symbols = symbols.compress(keep_mask)
    offsets = lengths_to_offsets(row_sums(keep_mask, offsets))
    padded = np.append(np.full(ORDER - 1, _SPACE, np.uint16), symbols).astype(">u2")
    ngrams = np.ndarray(len(symbols), ">u8", padded, strides=(2,)).astype(np.uint64)
    for prefix_length in range(1, ORDER):
        prefix_indices = (
            offsets[:-1][np.diff(offsets) >= prefix_length] + prefix_length - 1
        )
        ngrams[prefix_indices] = (
            ngrams[prefix_indices] & _MASKS[prefix_length]
            | _SPACES & ~_MASKS[prefix_length]
        )
    return ngrams, offsets


def estimate_models(counts: DataFrame, max_entries: int) -> Models:
    """Estimate a model for each `lang` from rows with a distinct highest-order `gram` and its `count`.

    Estimation runs entirely in Spark and no n-grams are pruned. `max_entries` only limits the size of collected chunks.
    """
    levels = [counts.select("lang", "gram", "count", F.lit(ORDER).alias("order"))]
    for order in reversed(range(1, ORDER)):
        suffix = F.col("gram").bitwiseAND(int(_MASKS[order])).alias("gram")
        levels.append(
            levels[-1].groupBy("lang", suffix).count().withColumn("order", F.lit(order))
        )
    ngrams = checkpoint(reduce(DataFrame.unionByName, levels))

    n1 = F.count_if(F.col("count") == 1) + 1
    n2 = F.count_if(F.col("count") == 2) + 1
    discounts = ngrams.groupBy("lang", "order").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    context = F.shiftrightunsigned("gram", _BITS)
    # Window partitions are bounded: a context has at most one row per symbol.
    context_window = Window.partitionBy("lang", context)
    context_total = F.sum("count").over(context_window)
    num_successors = F.count("*").over(context_window)
    discounted_ngrams = checkpoint(
        ngrams.join(F.broadcast(discounts), ["lang", "order"]).select(
            "lang",
            "order",
            "gram",
            ((F.col("count") - F.col("discount")) / context_total).alias("share"),
            (F.col("discount") * num_successors / context_total).alias("back_off"),
        )
    )
    # The empty context applies to every symbol, so its term also includes the uniform base probability.
    back_off = F.col("back_off") * F.when(
        F.col("order") == 1, _UNIFORM_PROBABILITY
    ).otherwise(1.0)
    context_terms = discounted_ngrams.groupBy("lang", context.alias("key")).agg(
        F.log(F.max(back_off)).alias("term")
    )
    terms = checkpoint(
        _compute_ngram_terms(discounted_ngrams).unionByName(
            context_terms.withColumn("is_context", F.lit(True))
        )
    )
    return Models(
        terms,
        dict(sorted(discounted_ngrams.groupBy("lang").count().collect())),
        max_entries,
    )


def log_probabilities(tables: Tables, ngrams: np.ndarray) -> np.ndarray:
    """Return the tables' contribution to the natural log probability of each n-gram's last symbol given its context."""
    ngram_hashes, ngram_terms, context_hashes, context_terms = tables
    log_probs = np.zeros(len(ngrams))
    for mask in _MASKS[1:]:
        suffixes = ngrams & mask
        log_probs += _lookup_values(context_hashes, context_terms, suffixes >> _BITS)
        log_probs += _lookup_values(ngram_hashes, ngram_terms, suffixes)
    return log_probs


def _encode_character(character: str) -> int:
    """Encode a character as a 16-bit symbol. Letters above U+FFFF share the otherwise unused surrogate range."""
    if unicodedata.category(character)[0] not in "LM":
        return _SPACE
    code_point = ord(character.lower()[0])
    return code_point if code_point >> _BITS == 0 else 0xD800 + code_point % 0x800


def _compute_ngram_terms(discounted_ngrams: DataFrame) -> DataFrame:
    """Compute each n-gram's term, joining each order to the interpolated probabilities of the order below."""
    back_off_probability = F.col("back_off") * F.col("shorter")
    probability = F.col("share") + back_off_probability
    levels = [
        discounted_ngrams.where(F.col("order") == 1).withColumn(
            "shorter", F.lit(_UNIFORM_PROBABILITY)
        )
    ]
    for order in range(1, ORDER):
        lower_order = levels[-1].select(
            "lang", F.col("gram").alias("ending"), probability.alias("shorter")
        )
        suffix = F.col("gram").bitwiseAND(int(_MASKS[order]))
        higher_order = discounted_ngrams.where(F.col("order") == order + 1).withColumn(
            "ending", suffix
        )
        levels.append(higher_order.join(lower_order, ["lang", "ending"]).drop("ending"))
    return reduce(DataFrame.unionByName, levels).select(
        "lang",
        F.col("gram").alias("key"),
        F.log1p(F.col("share") / back_off_probability).alias("term"),
        F.lit(False).alias("is_context"),
    )


def _build_lookup_tables(terms: pd.DataFrame) -> Tables:
    def sort_by_hash(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix_hash(rows["key"].to_numpy().view(np.uint64))
        order = np.argsort(hashes)
        return hashes[order], rows["term"].to_numpy()[order]

    return *sort_by_hash(terms[~terms["is_context"]]), *sort_by_hash(
        terms[terms["is_context"]]
    )


def _lookup_values(
    hashes: np.ndarray, values: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    if not len(hashes):
        return np.zeros(len(keys))
    unique_indices, inverse = factorize(keys)
    query_hashes = mix_hash(keys[unique_indices])
    positions = np.minimum(np.searchsorted(hashes, query_hashes), len(hashes) - 1)
    return np.where(hashes[positions] == query_hashes, values[positions], 0.0)[inverse]
