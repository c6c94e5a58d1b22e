"""Shuffle one value per word without the overhead of one row per word.

Documents are partitioned into *shards* of bounded size, and hashes into the same number of *buckets*. The two exchange
*packets*: rows that hold a `target`, an `origin` and arrays of values. Shards pre-aggregate their output to one entry
per hash, so a passage that makes up a third of the corpus skews its bucket no more than a partial aggregate would.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.llm.arrays import to_list_array, run_offsets, stable_argsort
from skytally.llm.blocks import column, total_text_bytes
from skytally.operators.frames import compute_num_partitions

SHARD_BYTES, _MAX_SHARD_BYTES = 4 << 20, 64 << 20
# About thirty words of text. A packet with fewer values is mostly header overhead.
_TEXT_BYTES_PER_PACKET = 200


class Shards:
    """Documents hash-partitioned by `doc_id` into shards of about `shard_bytes`, with other columns in a `rest` struct.

    The default shard size is 4 MB. Above about 80 GB it grows with the square root of the corpus size, up to 64 MB, to
    avoid small packets. Processing a shard takes about 20 times its size in memory. Rows with the same id share a shard.

    However often one plan uses `grouped`, Spark shuffles the texts once and reuses that exchange.
    """

    def __init__(self, docs: DataFrame, shard_bytes: int | None = None):
        total_bytes = total_text_bytes(docs)
        default_shard_bytes = min(
            max(SHARD_BYTES, math.isqrt(total_bytes * _TEXT_BYTES_PER_PACKET)),
            _MAX_SHARD_BYTES,
        )
        self.count = compute_num_partitions(
            docs.sparkSession, total_bytes, shard_bytes or default_shard_bytes
        )
        self._columns = docs.columns
        self._rows = docs.select(
            F.pmod(F.xxhash64("doc_id"), F.lit(self.count)).alias("shard"),
            F.col("doc_id").cast("bigint"),
            F.col("text").cast("string"),
            F.struct(*(column(name) for name in docs.columns if name != "text")).alias(
                "rest"
            ),
        )

    @property
    def grouped(self) -> GroupedData:
        # Re-alias the columns to get new expression ids, because the cogrouped packets derive from the same rows.
        return self._rows.toDF(*self._rows.columns).groupBy("shard")

    def result_schema(self, added_ddl: str) -> StructType:
        """Return a result schema with `rest`, `text` and the columns in `added_ddl`."""
        return StructType(
            [
                self._rows.schema["rest"],
                *StructType.fromDDL(f"text string, {added_ddl}"),
            ]
        )

    def restored(self, result: DataFrame) -> DataFrame:
        """Flatten a `result_schema` DataFrame into the original document columns, followed by the added ones."""
        added_columns = result.columns[2:]
        original_columns = (
            name for name in self._columns if name.lower() not in added_columns
        )
        return result.select(
            *(
                name if name == "text" else F.col("rest")[name].alias(name)
                for name in original_columns
            ),
            *added_columns,
        )


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each hash to a bucket using only its upper 32 bits."""
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)


def bucket_column(hash_col: str, num_buckets: int) -> Column:
    """Return the Spark equivalent of `hash_to_bucket` for a column of hashes stored as signed integers."""
    return F.shiftrightunsigned(F.shiftrightunsigned(hash_col, 32) * num_buckets, 32)


def truncate_hashes(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Reduce each hash to its bucket id (upper bits) and the lower 32 bits that are stored in a packet.

    The bucket count scales with the data, so the collision probability per key does not grow.
    """
    return hash_to_bucket(hashes, num_buckets) << 32 | (
        hashes.view(np.int64) & 0xFFFFFFFF
    )


def packet_schema(**element_types: str) -> str:
    array_fields = ", ".join(
        f"{name} array<{element_type}>" for name, element_type in element_types.items()
    )
    return f"target bigint, origin bigint, {array_fields}"


def build_packets(
    origin: int, targets: np.ndarray, **values: np.ndarray | pa.Array
) -> pa.Table:
    """Build one packet per distinct target, preserving the input order of its values."""
    if np.any(targets[1:] < targets[:-1]):
        order = stable_argsort(targets)
        targets, values = targets[order], {
            name: array.take(order) for name, array in values.items()
        }
    offsets = run_offsets(targets)
    header = {
        "target": targets[offsets[:-1]],
        "origin": np.full(len(offsets) - 1, origin),
    }
    return pa.table(
        header | {name: to_list_array(array, offsets) for name, array in values.items()}
    )


def packet_origins(packets: pa.Table, name: str) -> np.ndarray:
    """Return the origin of each value in the array column `name`."""
    return np.repeat(
        packets["origin"].to_numpy(), pc.list_value_length(packets[name]).to_numpy()
    )


def unpack_packets(packets: pa.Table, *names: str) -> list[np.ndarray]:
    """Return the `packet_origins`, followed by each named array column, flattened."""
    return [
        packet_origins(packets, names[0]),
        *(pc.list_flatten(packets[name]).to_numpy() for name in names),
    ]
