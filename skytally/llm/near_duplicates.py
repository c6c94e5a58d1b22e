"""Group near-duplicate documents with a multi-index Hamming join on MinHash signatures.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Shuffle their index keys in packets; each shared key becomes a bucket. Similar signatures that sort together are
   first assigned to a leader, so a very large group does not inflate each of its many buckets.
3. Compare signatures within each bucket. Every pair within the Hamming radius ends up in the same candidate cluster.
4. Within each cluster, verify pairs inside the radius on their full shingle sets, and contract the verified links.

Steps 3 and 4 produce about one link per document and never all pairs; see `linking`.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import (
    to_binary_array,
    factorize,
    combine_hashes,
    row_sums,
    mix_hash,
)
from skytally.llm.blocks import Columns, annotate_in_blocks, column
from skytally.llm.linking import find_spanning_links
from skytally.llm.minhash import MultiIndex, shingle_sets
from skytally.llm.shards import (
    hash_to_bucket,
    packet_schema,
    build_packets,
    truncate_hashes,
    unpack_packets,
)
from skytally.operators.components import connected_components
from skytally.operators.frames import (
    broadcast_if_small,
    salted_join,
    compute_num_partitions,
)
from skytally.sources.files import checkpoint

_KEYS_PER_BUCKET = 1 << 18
_SIGNATURES_PER_BLOCK = 2000
_SIGNATURES_PER_TASK = 200_000
_MAX_BROADCAST_IDS = 1_000_000


def group_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_size: int = 5,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return one row per `doc_id` with `n_shingles`, `component_id`, `kept` and its input row count, `n_rows`.

    Each document is represented by its set of `shingle_size`-word shingles, split on ASCII whitespace with A to Z
    lowercased; a shorter text is one shingle. Documents are linked if their Jaccard similarity is at least
    `similarity`. `component_id` is the minimum id in the connected component, and `kept` flags that document. There are
    no false positives. The false negative rate is below 1 in 100,000 at the threshold and falls steeply above it.

    Texts without words are never linked. Rows with a null id are dropped. Rows that share an id count as one document,
    which is linked through any of its texts and reports the maximum shingle count. Other columns are dropped.
    """
    index = MultiIndex.for_similarity(similarity)
    threshold = Fraction(similarity).limit_denominator(10_000)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text").filter(
        F.col("id").isNotNull()
    )
    signatures = checkpoint(_compute_signatures(texts, index, shingle_size))
    representatives = checkpoint(
        signatures.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    clusters = _find_candidate_clusters(
        representatives.select("id", "signature"), index, block_bytes
    )

    candidates = checkpoint(
        _build_full_shingle_sets(
            texts.join(broadcast_if_small(clusters, _MAX_BROADCAST_IDS), "id"),
            index,
            shingle_size,
        )
    )
    members = candidates.select("group", "id", F.length("item").alias("bytes"))
    links = find_spanning_links(
        members,
        candidates.drop("group"),
        lambda items: index.confirmed(items, threshold),
        block_bytes,
    )

    canonical_ids = representatives.filter(F.col("copies") > 1).select(
        "digest", F.col("id").alias("b")
    )
    exact_links = salted_join(
        signatures.select("digest", F.col("id").alias("a")),
        canonical_ids,
        "digest",
        "a",
    ).drop("digest")
    components = connected_components(checkpoint(links.unionByName(exact_links))).toDF(
        "doc_id", "component"
    )
    component_id = F.coalesce("component", "doc_id")
    return (
        signatures.groupBy(F.col("id").alias("doc_id"))
        .agg(F.max("n_shingles").alias("n_shingles"), F.count("*").alias("n_rows"))
        .join(components, "doc_id", "left")
        .withColumns(
            {"component_id": component_id, "kept": component_id == F.col("doc_id")}
        )
        .select("doc_id", "n_shingles", "component_id", "kept", "n_rows")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: float = 0.8, shingle_size: int = 5
) -> DataFrame:
    """Return the documents that `group_near_duplicates` keeps, with all their columns.

    If several rows share a kept id, the one whose text sorts last is retained. Rows with a null id pass through.
    """
    groups = group_near_duplicates(docs, similarity, shingle_size)
    duplicate_ids = checkpoint(
        groups.filter(~F.col("kept") | (F.col("n_rows") > 1)).select("doc_id", "kept")
    )
    deduplicated = docs.join(
        broadcast_if_small(duplicate_ids.select("doc_id"), _MAX_BROADCAST_IDS),
        "doc_id",
        "left_anti",
    )
    if not duplicate_ids.filter("kept").isEmpty():
        shared_id_rows = docs.join(duplicate_ids.filter("kept"), "doc_id", "left_semi")
        canonical_rows = shared_id_rows.groupBy("doc_id").agg(
            F.max_by(F.struct("*"), F.struct("text")).alias("row")
        )
        deduplicated = deduplicated.union(canonical_rows.select("row.*"))
    return deduplicated.select(*map(column, docs.columns))


def _compute_signatures(
    texts: DataFrame, index: MultiIndex, shingle_size: int
) -> DataFrame:
    def compute_signature_columns(block: pa.Array) -> Columns:
        shingles, offsets = shingle_sets(block, shingle_size)
        digests = np.column_stack(
            [row_sums(shingles, offsets), row_sums(mix_hash(shingles), offsets)]
        )
        return {
            "n_shingles": np.diff(offsets),
            "digest": _matrix_to_binary_array(digests),
            "signature": _matrix_to_binary_array(index.signatures(shingles, offsets)),
        }

    return annotate_in_blocks(
        texts,
        compute_signature_columns,
        "n_shingles bigint, digest binary, signature binary",
    ).drop("text")


def _build_full_shingle_sets(
    texts: DataFrame, index: MultiIndex, shingle_size: int
) -> DataFrame:
    def compute_shingle_columns(block: pa.Array) -> Columns:
        shingles, offsets = shingle_sets(block, shingle_size)
        signatures = _matrix_to_binary_array(index.signatures(shingles, offsets))
        return {"signature": signatures, "shingles": to_binary_array(shingles, offsets)}

    shingled = annotate_in_blocks(
        texts, compute_shingle_columns, "signature binary, shingles binary"
    )
    return shingled.select(
        "group", "id", F.concat("signature", "shingles").alias("item")
    )


def _matrix_to_binary_array(matrix: np.ndarray) -> pa.BinaryArray:
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _find_candidate_clusters(
    signatures: DataFrame, index: MultiIndex, block_bytes: int
) -> DataFrame:
    """Return `(id, group)` rows such that any two signatures within the Hamming radius share a group."""

    def assign_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in _iter_signature_blocks(batches):
            leaders, radii = index.leaders(matrix)
            items = _matrix_to_binary_array(np.column_stack([matrix, radii]))
            leader_items = pc.if_else(leaders == np.arange(len(batch)), items, None)
            yield batch.append_column(
                "leader", batch["id"].take(leaders)
            ).append_column("item", leader_items)

    num_partitions = compute_num_partitions(
        signatures.sparkSession, signatures.count(), _SIGNATURES_PER_TASK
    )
    sorted_signatures = signatures.repartitionByRange(
        num_partitions, "signature"
    ).sortWithinPartitions("signature", "id")
    with_leaders = checkpoint(
        sorted_signatures.mapInArrow(
            assign_leaders, "id bigint, signature binary, leader bigint, item binary"
        )
    )
    items = with_leaders.select("id", "item").dropna()
    followers = with_leaders.filter(F.isnull("item"))
    buckets = _find_shared_keys(with_leaders.select("leader", "signature"), index)
    links = find_spanning_links(
        buckets.withColumn("bytes", F.lit(index.symbols)),
        items,
        index.within_reach,
        block_bytes,
    )
    components = connected_components(
        checkpoint(links.union(followers.select("id", "leader")))
    )
    return checkpoint(components.toDF("id", "group"))


def _iter_signature_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for block in pa.table(batch).to_batches(_SIGNATURES_PER_BLOCK):
            yield block, np.frombuffer(
                b"".join(block["signature"].to_pylist()), np.uint8
            ).reshape(len(block), -1)


def _find_shared_keys(signatures: DataFrame, index: MultiIndex) -> DataFrame:
    """Return `(group, id)` rows for the index keys that map to more than one leader."""
    num_buckets = compute_num_partitions(
        signatures.sparkSession,
        signatures.count() * index.keys_per_signature,
        _KEYS_PER_BUCKET,
    )

    def emit_key_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in _iter_signature_blocks(batches):
            hashes = index.keys(matrix).ravel()
            ids = np.repeat(batch["leader"].to_numpy(), index.keys_per_signature)
            distinct_indices, _ = factorize(combine_hashes(ids.view(np.uint64), hashes))
            keys = truncate_hashes(hashes[distinct_indices], num_buckets)
            ids = ids[distinct_indices]
            first_indices, codes = factorize(keys)
            # Keys repeated in this block are known to be shared. Send one copy to the key's bucket; spread the rest to avoid skew.
            targets = hash_to_bucket(mix_hash(ids.view(np.uint64)), num_buckets)
            targets[first_indices] = keys[first_indices] >> 32
            values = {
                "key": keys.astype(np.int32),
                "home": (keys >> 32).astype(np.int32),
                "id": ids,
            }
            yield from build_packets(
                0, targets, **values, recurs=np.bincount(codes)[codes] > 1
            ).to_batches()

    def filter_shared_keys(packets: pa.Table) -> pa.Table:
        _, keys, key_buckets, ids, is_repeated = unpack_packets(
            packets, "key", "home", "id", "recurs"
        )
        keys = key_buckets.astype(np.int64) << 32 | keys.view(np.uint32)
        _, codes = factorize(keys)
        is_shared = is_repeated | (np.bincount(codes)[codes] > 1)
        return pa.table({"group": keys[is_shared], "id": ids[is_shared]})

    key_packets = signatures.mapInArrow(
        emit_key_packets,
        packet_schema(key="int", home="int", id="bigint", recurs="boolean"),
    )
    return checkpoint(
        key_packets.groupBy("target").applyInArrow(
            filter_shared_keys, "group bigint, id bigint"
        )
    )
