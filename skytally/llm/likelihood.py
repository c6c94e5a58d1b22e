"""Score documents by their likelihood under a unigram subword model, marginalised over all segmentations.

Pieces never span words, so a document's lattice is a chain of word lattices and its probability is their product.
Each distinct word is therefore scored once, in its hash bucket, and each shard looks up the words it contains.
The word table grows with the corpus and is never collected or broadcast; only the fixed piece vocabulary is.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import SortedHashes, row_sums, sorted_distinct
from skytally.llm.blocks import text_blocks
from skytally.llm.lattice import Lattice, PieceTrie, read_vocabulary
from skytally.llm.shards import (
    SHARD_BYTES,
    Shards,
    bucket_column,
    hash_to_bucket,
    packet_origins,
    packet_schema,
    build_packets,
    unpack_packets,
)
from skytally.llm.words import Words, extract_slices
from skytally.sources.files import checkpoint

_LOOKUP_REQUEST_SCHEMA = packet_schema(word="binary")
_LOOKUP_RESPONSE_SCHEMA = packet_schema(count="bigint", log_probability="double")
_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class SubwordModel:
    """A fitted unigram subword model.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end-of-sequence (EOS) token is appended.
    `word_counts` (`word`, `hash`, `count`) is built from `n_texts` texts with `n_tokens` tokens including EOS, of which
    `n_types` are distinct. `log_probabilities` has one entry per piece in the trie, followed by one for EOS.
    """

    trie: PieceTrie
    log_probabilities: np.ndarray
    word_counts: DataFrame
    n_texts: int
    n_tokens: int
    n_types: int


def fit_subword_model(
    docs: DataFrame,
    vocabulary_file: str | Path,
    passes: int = 2,
    prior_tokens: float = 1000.0,
) -> SubwordModel:
    """Count the words in the corpus and fit the scores of an existing SentencePiece vocabulary to them.

    No pieces are added or dropped. Piece probabilities are re-estimated over `passes` iterations of expectation
    maximisation, using the file's probabilities as a prior weighted as `prior_tokens` tokens. With zero passes or no
    texts, the file's scores are used unchanged. Executors do not need access to the file.
    """
    partial_counts_df = docs.select("text").mapInArrow(
        _count_words, "word binary, hash bigint, count bigint"
    )
    word_counts_df = checkpoint(
        partial_counts_df.groupBy("word", "hash").agg(F.sum("count").alias("count"))
    )
    n_distinct_words, n_words = word_counts_df.agg(
        F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
    ).first()
    n_texts = docs.count()

    vocabulary = read_vocabulary(vocabulary_file)
    trie = PieceTrie(list(vocabulary))
    counts = prior = np.append(prior_tokens * np.array(list(vocabulary.values())), 1.0)
    for _ in range(passes):
        counts = prior + np.append(
            _expected_piece_counts(
                word_counts_df, trie, np.log(counts / counts.sum())[:-1]
            ),
            n_texts,
        )
    return SubwordModel(
        trie,
        np.log(counts / counts.sum()),
        word_counts_df,
        n_texts,
        n_words + n_texts,
        n_distinct_words + (n_texts > 0),
    )


def score_likelihood(
    docs: DataFrame, model: SubwordModel, shard_bytes: int | None = None
) -> DataFrame:
    """Add `score`, the log10 probability of each text including its EOS token. The score is always finite.

    `base_score` is the same quantity under a word-level baseline with add-one smoothing. `n_tokens` counts the words
    plus EOS, and `n_known` counts the tokens seen in training. A null or empty text is scored as EOS alone.
    `doc_id` is only used to assign rows to shards and may be null or duplicated.
    """
    shards = Shards(docs, shard_bytes)
    n_buckets = shards.count
    trie = model.trie
    log_probabilities = model.log_probabilities
    eos_count = model.n_texts
    log_total = math.log10(model.n_tokens + model.n_types + 1)

    def build_requests(shard_key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        hashes, words, _ = _distinct_words(shard["text"].combine_chunks())
        return build_packets(
            shard_key[0].as_py(), hash_to_bucket(hashes, n_buckets), word=words
        )

    def build_responses(
        bucket_key: tuple[pa.Scalar], requests: pa.Table, known_words: pa.Table
    ) -> pa.Table:
        encoded_words = requests["word"].combine_chunks().flatten().dictionary_encode()
        words = encoded_words.dictionary
        word_indices = encoded_words.indices.to_numpy()
        counts = (
            known_words["count"]
            .take(pc.index_in(words, known_words["word"].combine_chunks()))
            .fill_null(0)
            .to_numpy()
        )
        log_marginals = np.empty(len(words))
        for block in text_blocks(words):
            log_marginals[block] = Lattice(
                words[block], trie, log_probabilities
            ).log_marginals()
        origin_shards = packet_origins(requests, "word")
        return build_packets(
            bucket_key[0].as_py(),
            origin_shards,
            count=counts[word_indices],
            log_probability=log_marginals[word_indices],
        )

    def score_shard(shard: pa.Table, responses: pa.Table) -> pa.Table:
        words = Words(shard["text"].combine_chunks(), fold_case=True)
        # Once sorted by bucket, the responses are in word hash order, matching the requests.
        _, counts, log_marginals = unpack_packets(
            responses.sort_by("origin"), "count", "log_probability"
        )
        word_indices = SortedHashes(sorted_distinct(words.hashes)).find(words.hashes)
        log_counts = row_sums(
            np.log10(counts + 1)[word_indices], words.offsets
        ) + math.log10(eos_count + 1)
        scores = {
            "n_tokens": words.counts + 1,
            "n_known": row_sums(counts[word_indices] > 0, words.offsets)
            + (eos_count > 0),
            "base_score": log_counts - (words.counts + 1) * log_total,
            "score": (
                row_sums(log_marginals[word_indices], words.offsets)
                + log_probabilities[-1]
            )
            / math.log(10),
        }
        return pa.table({"rest": shard["rest"], "text": shard["text"], **scores})

    requests_df = shards.grouped.applyInArrow(build_requests, _LOOKUP_REQUEST_SCHEMA)
    known_words_df = model.word_counts.select(
        bucket_column("hash", n_buckets).alias("bucket"), "word", "count"
    )
    responses_df = (
        requests_df.groupBy("target")
        .cogroup(known_words_df.groupBy("bucket"))
        .applyInArrow(build_responses, _LOOKUP_RESPONSE_SCHEMA)
    )
    scored_df = shards.grouped.cogroup(responses_df.groupBy("target")).applyInArrow(
        score_shard, shards.result_schema(_SCORES_SCHEMA)
    )
    return shards.restored(scored_df)


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, pa.BinaryArray, np.ndarray]:
    """Return the hash, bytes and count of each distinct word, sorted by hash."""
    words = Words(texts, fold_case=True)
    hashes = sorted_distinct(words.hashes)
    word_indices = SortedHashes(hashes).find(words.hashes)
    representatives = np.empty(len(hashes), np.int64)
    representatives[word_indices] = np.arange(len(words))
    return (
        hashes,
        extract_slices(
            words.data, words.starts[representatives], words.ends[representatives]
        ),
        np.bincount(word_indices),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch["text"], 2 * SHARD_BYTES):
            hashes, words, counts = _distinct_words(batch["text"][block])
            yield pa.record_batch(
                {"word": words, "hash": hashes.view(np.int64), "count": counts}
            )


def _expected_piece_counts(
    word_counts_df: DataFrame, trie: PieceTrie, log_probabilities: np.ndarray
) -> np.ndarray:
    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(log_probabilities))
        for batch in batches:
            for block in text_blocks(batch["word"]):
                lattice = Lattice(batch["word"][block], trie, log_probabilities)
                piece_counts += lattice.expected_uses(batch["count"][block].to_numpy())
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    totals = (
        word_counts_df.mapInArrow(run_e_step, "piece bigint, uses double")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    return np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), len(log_probabilities)
    )
