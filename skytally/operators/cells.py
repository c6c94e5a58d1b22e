"""Hierarchical partitioning of cosine lists, so that lists too large for one task do not make searches quadratic.

Centroids are broadcast to every task, which limits their number. An oversized list is therefore split recursively into
*cells* around *pivots* sampled from its own vectors. Pivots stay in DataFrames and are compared only with vectors
routed to their parent cell. An unsplit list is a single cell whose id is the list id.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.functions.stats import in_sample
from skytally.functions.vectors import angle, to_normalized_matrix
from skytally.operators.frames import broadcast_if_small, compute_num_partitions
from skytally.sources.files import checkpoint

_BLOCKS_PER_TASK = 32
_MAX_BROADCAST_CELLS = 1_000_000
_MIN_PIVOTS = 16
_ROWS_PER_MATMUL = 512


def split_cells(
    members: DataFrame, block_rows: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split the cells of materialised `(key, embedding, cell, distance, ...)` rows until none exceeds `block_rows`.

    Return the reassigned rows and the pivots of each new level as `(cell, child, embedding, radius)`.
    """
    levels = []
    while not (
        oversized_cells := checkpoint(
            members.groupBy("cell").count().filter(F.col("count") > block_rows)
        )
    ).isEmpty():
        with_counts_df = members.join(
            broadcast_if_small(oversized_cells, _MAX_BROADCAST_CELLS), "cell", "left"
        )
        target_pivot_count = F.greatest(
            F.least(4 * F.col("count") / block_rows, F.lit(block_rows / 2)),
            F.lit(_MIN_PIVOTS),
        )
        sampled_df = with_counts_df.filter(
            in_sample("key", target_pivot_count / F.col("count"), seed=len(levels))
        )
        pivots = checkpoint(
            sampled_df.select(
                "cell", F.xxhash64("cell", "key").alias("child"), "embedding"
            )
        )

        to_reassign_df = (
            with_counts_df.dropna(subset="count")
            .drop("count")
            .withColumn("bound", F.lit(None).cast("double"))
        )
        reassigned_df = _route_to_child_cells(
            to_reassign_df, pivots, 1, block_rows
        ).drop("bound")
        members = checkpoint(
            reassigned_df.unionByName(
                with_counts_df.filter(F.col("count").isNull()).drop("count")
            )
        )
        radii = members.groupBy(F.col("cell").alias("child")).agg(
            F.max("distance").alias("radius")
        )
        levels.append(checkpoint(pivots.join(radii, "child")))
    return members, levels


def route_to_leaf_cells(
    probes: DataFrame, levels: Sequence[DataFrame], num_nearest: int, block_rows: int
) -> DataFrame:
    """Route `(key, embedding, cell, bound, ...)` rows to the leaf cells that may contain a vector within `bound`.

    A probe with a null bound is routed only to the `num_nearest` closest children of each cell.
    """
    for pivots in levels:
        probes = checkpoint(
            _route_to_child_cells(probes, pivots, num_nearest, block_rows)
        )
    return probes


def cogroup_by_cell(
    probes: DataFrame,
    members: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    block_rows: int,
) -> DataFrame:
    """Cogroup probes and members by `cell` and apply `func`, salting so each call gets at most about `block_rows` probes."""
    block_counts = checkpoint(
        probes.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    )
    num_partitions = compute_num_partitions(
        probes.sparkSession,
        block_counts.agg(F.sum("blocks")).first()[0] or 0,
        _BLOCKS_PER_TASK,
    )
    block_lookup = broadcast_if_small(block_counts, _MAX_BROADCAST_CELLS)

    def group_by_block(df: DataFrame, block: Column) -> GroupedData:
        salted_df = df.join(block_lookup, "cell").select(
            *df.columns, block.alias("block")
        )
        # Both sides may share lineage. Re-alias the columns to avoid ambiguous references in Spark.
        return (
            salted_df.toDF(*salted_df.columns)
            .repartition(num_partitions, "cell", "block")
            .groupBy("cell", "block")
        )

    hashed_block = F.pmod(F.xxhash64("key"), "blocks")
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        group_by_block(probes, hashed_block)
        .cogroup(group_by_block(members, all_blocks))
        .applyInArrow(func, schema)
    )


def _route_to_child_cells(
    probes: DataFrame, pivots: DataFrame, num_nearest: int, block_rows: int
) -> DataFrame:
    """Route probes down one level and set their `distance` to the pivot. Probes in unsplit cells keep their cell."""
    probes = probes.withColumns(
        {"distance": F.lit(None).cast("double"), "draw": F.xxhash64("key", "cell")}
    )

    def route_block(probe_block: pa.Table, children: pa.Table) -> pa.Table:
        probe_block = probe_block.drop_columns("block")
        if not len(probe_block) or not len(children):
            return probe_block
        pivot_vectors = to_normalized_matrix(children["embedding"])
        angular_radii = _get_angular_radii(children)
        routed_tables = []
        for batch in probe_block.to_batches(_ROWS_PER_MATMUL):
            similarities = np.round(
                to_normalized_matrix(batch["embedding"]) @ pivot_vectors.T, 12
            )
            bounds = batch["bound"].to_numpy(zero_copy_only=False)[:, None]
            in_range = angle(similarities) - angular_radii <= angle(1 - bounds)
            row_indices, child_indices = np.nonzero(
                np.where(
                    np.isnan(bounds),
                    _top_k_mask(similarities, batch["draw"], num_nearest),
                    in_range,
                )
            )
            updates = {
                "cell": children["child"].to_numpy()[child_indices],
                "distance": 1 - similarities[row_indices, child_indices],
            }
            routed_tables.append(
                pa.table(
                    dict(zip(batch.column_names, batch.take(row_indices).columns))
                    | updates
                )
            )
        return pa.concat_tables(routed_tables)

    return cogroup_by_cell(probes, pivots, route_block, probes.schema, block_rows).drop(
        "draw"
    )


def _get_angular_radii(pivots: pa.Table) -> np.ndarray | float:
    return (
        angle(1 - pivots["radius"].to_numpy())
        if "radius" in pivots.column_names
        else 0.0
    )


def _top_k_mask(similarities: np.ndarray, tie_breakers: pa.Array, k: int) -> np.ndarray:
    """Return a mask of each row's top `k` values. Ties break pseudo-randomly so that parallel vectors can be split."""
    rotated_indices = (
        np.arange(similarities.shape[1])
        + tie_breakers.to_numpy()[:, None] % similarities.shape[1]
    ) % similarities.shape[1]
    order = np.argsort(
        -np.take_along_axis(similarities, rotated_indices, axis=1),
        axis=1,
        kind="stable",
    )[:, :k]
    mask = np.zeros(similarities.shape, bool)
    np.put_along_axis(
        mask, np.take_along_axis(rotated_indices, order, axis=1), True, axis=1
    )
    return mask
