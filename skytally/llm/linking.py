"""Find the exact connected components within candidate groups without materialising every link.

A group that fits in one block is processed by one task, which skips pairs that are already connected and emits one link
per member. A larger group is hash-partitioned into blocks, with the same few *pivots* replicated to each block. Members
connected to the pivots form the group's *core* and need no further comparison with each other. Only the remaining
non-core (`loose`) members are then compared with all members, one block pair at a time. As a result, a very large group
of near-duplicates takes linear work, no task holds more than two blocks, and connectivity is always preserved.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.operators.frames import salted_join
from skytally.sources.files import checkpoint

# Takes an item index and candidate indices, and returns a mask of the candidates linked to that item.
Links = Callable[[int, np.ndarray], np.ndarray]
Comparison = Callable[[Sequence[bytes]], Links]

_PIVOTS = 16
# Ratio of the maximum block size to the default block size.
_SMALL_BLOCKS = 16
# More non-core blocks would increase parallelism, but each one replicates the group again.
_LOOSE_BLOCKS = 4
# Overhead added to each member's size, which bounds the number of pairs in a block of small items.
_MEMBER_BYTES = 2048
_ROWS_PER_BATCH = 10_000


def find_spanning_links(
    members: DataFrame, items: DataFrame, compare: Comparison, block_bytes: int
) -> DataFrame:
    """Return links `(a, b)` that connect two members of a group if and only if they are transitively linked.

    `members` (`group`, `id`, `bytes`) and `items` (`id`, `item`) must be materialised; `bytes` is the size of `item`.
    Blocks only grow to `block_bytes` when that reduces replication, i.e. for groups with many non-core members.
    """
    members = members.withColumn("bytes", F.col("bytes") + _MEMBER_BYTES)
    components_df = checkpoint(
        _join_up(_assign_tiles(members, block_bytes / _SMALL_BLOCKS), items, compare)
    )
    pair_tiles_df = _build_block_pair_tiles(
        components_df.filter("is_split"), block_bytes
    )
    if pair_tiles_df is not None:
        components_df = components_df.unionByName(
            _join_up(pair_tiles_df, items, compare)
        )
    return (
        components_df.filter(F.col("id") != F.col("root"))
        .select("id", "root")
        .toDF("a", "b")
        .distinct()
    )


def _assign_tiles(members: DataFrame, block_bytes: float) -> DataFrame:
    """Assign each member its `tile` and `role`, deduplicating groups with identical members."""
    membership_hash = F.array(
        *(F.sum(F.shiftright(F.xxhash64(F.lit(seed), "id"), 36)) for seed in range(4))
    )
    n_blocks = _block_count(F.col("bytes"), block_bytes)
    group_sizes_df = (
        members.groupBy("group")
        .agg(
            membership_hash.alias("membership"),
            n_blocks.alias("blocks"),
            F.count("*").alias("size"),
        )
        .groupBy("membership", "blocks", "size")
        .agg(F.min("group").alias("group"))
    )
    is_split = F.col("blocks") > 1
    # Pivots are a random sample, limited to one block's worth of members.
    sampling_modulus = F.greatest(F.ceil(F.col("size") / _PIVOTS), "blocks")
    is_pivot = is_split & (F.pmod(F.xxhash64("group", "id"), sampling_modulus) == 0)
    tiles = F.when(is_pivot, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(_hash_to_block("blocks"))
    )
    role = F.when(is_pivot, "pivot").when(is_split, "split").otherwise("whole")
    sized_members_df = salted_join(members, group_sizes_df, "group", "id")
    return sized_members_df.select(
        "group", "id", role.alias("role"), F.explode(tiles).alias("tile")
    )


def _build_block_pair_tiles(
    components_df: DataFrame, block_bytes: int
) -> DataFrame | None:
    """Build tiles pairing each non-core block with every other block in its group, or None if all members are core."""
    if components_df.filter(~F.col("in_core")).isEmpty():
        return None
    members = components_df.groupBy("group", "id").agg(
        F.max("in_core").alias("in_core"), F.max("bytes").alias("bytes")
    )
    non_core_bytes, core_bytes = (
        F.when(F.col("in_core") == in_core, F.col("bytes")).otherwise(0)
        for in_core in (False, True)
    )
    target_bytes = F.greatest(
        F.least(F.sum(non_core_bytes) / _LOOSE_BLOCKS, F.lit(block_bytes)),
        F.lit(block_bytes / _SMALL_BLOCKS),
    )
    block_counts_df = members.groupBy("group").agg(
        _block_count(non_core_bytes, target_bytes).alias("loose"),
        _block_count(core_bytes, target_bytes).alias("core"),
    )
    sized_members_df = salted_join(
        members, block_counts_df.filter(F.col("loose") > 0), "group", "id"
    )
    block_id = F.when(
        F.col("in_core"), F.col("loose") + _hash_to_block("core")
    ).otherwise(_hash_to_block("loose"))
    n_paired_blocks = F.when(F.col("in_core"), F.col("loose")).otherwise(
        F.col("loose") + F.col("core")
    )
    block_pairs_df = sized_members_df.withColumn("own", block_id).withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1))
    )
    return block_pairs_df.filter(
        (F.col("own") != F.col("other")) | (n_paired_blocks == 1)
    ).select(
        "group",
        "id",
        F.when(F.col("in_core"), "core").otherwise("loose").alias("role"),
        (F.greatest("own", "other") * F.col("loose") + F.least("own", "other")).alias(
            "tile"
        ),
    )


def _block_count(sizes: Column, block_bytes: Column | float) -> Column:
    return F.least(F.ceil(F.sum(sizes) / block_bytes), F.count_if(sizes > 0))


def _hash_to_block(block_count_column: str) -> Column:
    return F.pmod(F.xxhash64("id"), block_count_column)


def _join_up(placed: DataFrame, items: DataFrame, compare: Comparison) -> DataFrame:
    """Compute connected components per tile. Each member's `root` is the minimum id in its component."""

    def process_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(
                *(
                    values.to_numpy(zero_copy_only=False).tolist()
                    for values in batch.columns
                )
            )
            for batch in batches
        )
        output_rows = []
        for (group, _), tile_rows in groupby(rows, itemgetter(0, 1)):
            _, _, ids, roles, tile_items = zip(*tile_rows)
            roots, core_mask = _connect_tile_members(
                np.array(ids), np.array(roles), tile_items, compare
            )
            is_split = roles[0] in ("pivot", "split")
            for member_id, root, in_core, item in zip(
                ids, roots.tolist(), core_mask.tolist(), tile_items
            ):
                if is_split or member_id != root:
                    output_rows.append(
                        (
                            group,
                            member_id,
                            root,
                            is_split,
                            in_core,
                            len(item) + _MEMBER_BYTES,
                        )
                    )
            if len(output_rows) >= _ROWS_PER_BATCH:
                yield _to_record_batch(output_rows)
                output_rows = []
        if output_rows:
            yield _to_record_batch(output_rows)

    tiles_df = (
        placed.join(items, "id")
        .repartition("group", "tile")
        .sortWithinPartitions("group", "tile", "id", "item")
    )
    return tiles_df.select("group", "tile", "id", "role", "item").mapInArrow(
        process_tiles,
        "group bigint, id bigint, root bigint, is_split boolean, in_core boolean, bytes bigint",
    )


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        list(map(pa.array, zip(*rows))),
        ["group", "id", "root", "is_split", "in_core", "bytes"],
    )


def _connect_tile_members(
    ids: np.ndarray, roles: np.ndarray, items: Sequence[bytes], compare: Comparison
) -> tuple[np.ndarray, np.ndarray]:
    """Return each member's root id and whether the member is connected to the largest component of pivots."""
    labels = _connected_components(compare(items), roles == "core")
    pivots = np.flatnonzero(roles == "pivot")
    if not len(pivots):
        return ids[labels], np.zeros(len(ids), bool)
    # Choose the core's representative from the pivots alone, so every block in the group picks the same one.
    pivot_labels = _connected_components(
        compare([items[pivot] for pivot in pivots]), np.zeros(len(pivots), bool)
    )
    return ids[labels], labels == labels[pivots[np.bincount(pivot_labels).argmax()]]


def _connected_components(is_linked: Links, in_core: np.ndarray) -> np.ndarray:
    """Label each item with the lowest index in its component. Items flagged `in_core` are already connected."""
    labels = np.where(in_core, in_core.argmax(), np.arange(len(in_core)))
    unvisited = np.ones(len(in_core), bool)
    for node in np.flatnonzero(~in_core):
        unvisited[node] = False
        candidates = np.flatnonzero(unvisited & (labels != labels[node]))
        neighbour_labels = (
            labels[candidates[is_linked(node, candidates)]]
            if len(candidates)
            else candidates
        )
        if len(neighbour_labels):
            merge_mask = np.zeros(len(labels), bool)
            merge_mask[neighbour_labels] = merge_mask[labels[node]] = True
            labels[merge_mask[labels]] = merge_mask.argmax()
            if not labels.any():
                break
    return labels
