"""Pack tokenised documents into fixed-capacity training sequences.

Pieces are hash-partitioned into *lots* of bounded size, so each lot has the corpus's length distribution, and each is
bin-packed by linear grouping. This takes one shuffle and wastes less than one of the thousands of sequences in a lot.
"""

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm import linear_grouping
from skytally.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    stable_argsort,
)
from skytally.llm.blocks import limit_arrow_batch_bytes, text_blocks, total_text_bytes
from skytally.llm.tokenizing import Encoder

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_ENCODING_BYTES = 2 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    capacity: int = 4096,
    num_groups: int = 256,
    lot_bytes: int = 16 << 20,
) -> DataFrame:
    """Pack each document's token ids, followed by `end_id`, into sequences of at most `capacity` tokens.

    Only documents longer than `capacity` are split, into full pieces and a remainder. Returns one row per piece:
    `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, `ids` (little-endian 32-bit),
    `sequence_id` and `offset` (token offset in the sequence, which has no gaps). Other columns are dropped. A null or
    empty text yields only `end_id`, and rows with a null or duplicate `doc_id` are packed like any other. The executors
    do not need access to `tokenizer_file`.
    """
    num_lots = max(1, math.ceil(total_text_bytes(docs) / lot_bytes))

    def pack_lot(lot_key: tuple[pa.Scalar], pieces: pa.Table) -> pa.Table:
        # Sort so that the sequences do not depend on input order, which makes task retries safe.
        order = pc.sort_indices(
            pieces, [(name, "ascending") for name in ("doc_id", "piece", "ids")]
        ).to_numpy()
        lengths = pieces["length"].to_numpy()[order]
        bins = linear_grouping.pack_bins(lengths, capacity, num_groups)
        sequence_ids, offsets = np.empty((2, len(order)), np.int64)
        sequence_ids[order], offsets[order] = bins * num_lots + lot_key[
            0
        ].as_py(), _offsets_in_bins(lengths, bins)
        packed = pieces.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )
        return packed.drop_columns("lot")

    return (
        _pieces(
            docs, Path(tokenizer_file).read_text(encoding="utf-8"), end_id, capacity
        )
        .withColumn(
            "lot", F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(num_lots))
        )
        .groupBy("lot")
        .applyInArrow(pack_lot, f"{_PIECES_SCHEMA}, sequence_id bigint, offset bigint")
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per packed sequence: `sequence_id`, `length`, `ids`, and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _pieces(
    docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int
) -> DataFrame:
    # Workers reuse a broadcast value across tasks, so storing the encoder in it also preserves its word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"tokenizer": tokenizer_json}
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if "encoder" not in broadcast_state.value:
                broadcast_state.value["encoder"] = Encoder(
                    broadcast_state.value["tokenizer"]
                )
            for block in text_blocks(batch["text"], _ENCODING_BYTES):
                token_ids, offsets = broadcast_state.value["encoder"].encode(
                    batch["text"][block]
                )
                yield _split_into_pieces(
                    batch["doc_id"][block],
                    np.insert(token_ids, offsets[1:], end_id),
                    np.diff(offsets) + 1,
                    capacity,
                )

    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    return limit_arrow_batch_bytes(texts).mapInArrow(tokenize, _PIECES_SCHEMA)


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    row_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(doc_lengths[row_indices] - piece_indices * capacity, capacity)
    pieces = {
        "doc_id": doc_ids.take(row_indices),
        "piece": piece_indices.astype(np.int32),
        "start": piece_indices * capacity,
        "length": lengths,
        "ids": to_binary_array(
            token_ids.astype("<u4", copy=False), lengths_to_offsets(lengths)
        ),
    }
    return pa.record_batch(pieces)


def _offsets_in_bins(lengths: np.ndarray, bins: np.ndarray) -> np.ndarray:
    order = stable_argsort(bins)
    prefix_sums = lengths_to_offsets(lengths[order])[:-1]
    offsets = np.empty_like(prefix_sums)
    offsets[order] = prefix_sums - np.maximum.accumulate(
        prefix_sums * run_starts(bins[order])
    )
    return offsets
