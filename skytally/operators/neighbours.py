"""Batch k-nearest-neighbour search by cosine distance.

Readings have few distinct descriptions and therefore few distinct embeddings, so searches use deduplicated vectors:

* *queries* are `(key, embedding)` rows, one per distinct query vector;
* *members* are `(key, embedding, ids)` rows, one per distinct stored vector, with the lowest ids that share it;
* *matches* are `(key, id, distance)` candidate rows, which include the nearest ids of each query.

Distances are computed by matrix multiplication over bounded blocks. Each block returns only its top k per query, so
the cross join is never materialised. Ties are broken by lowest id. A zero vector has a null distance and ranks last.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.vectors import (
    DISTANCE_DECIMALS,
    angle,
    is_nonzero_vector,
    rounded_distance,
    to_normalized_matrix,
)
from skytally.operators.cells import route_to_leaf_cells, cogroup_by_cell, split_cells
from skytally.operators.cosine_lists import (
    MAX_LISTS,
    CosineLists,
    aggregate_per_list,
    train_lists,
)
from skytally.operators.frames import prepare_skew_join_lookup
from skytally.operators.keys import top_n_per_key
from skytally.sources.files import checkpoint

# Maximum number of vectors to broadcast, or to compare per side in one task: 6 MB at 384 floats each.
BLOCK_ROWS = 4096
_MATMUL_BATCH_ROWS = 512
_INITIAL_PROBES = 3
# Allows for distance rounding and the numerical error of an angle computed from a cosine near 1.
_PRUNING_TOLERANCE = 1e-5
_TOP_K_MEMBERS_DDL = "key string, rank int, ids array<bigint>, distance double"


@dataclass(frozen=True)
class ListedMembers:
    """Inverted file (IVF) index: members assigned to lists and cells, list radii, and the pivots of each cell level."""

    lists: CosineLists
    members: DataFrame
    levels: list[DataFrame]
    radii: np.ndarray
    block_rows: int

    @classmethod
    def of(
        cls, lists: CosineLists, assigned: DataFrame, block_rows: int = BLOCK_ROWS
    ) -> "ListedMembers":
        """Build an index from members that already have a `list_id` and `distance`."""
        members = checkpoint(
            assigned.withColumn("cell", F.col("list_id").cast("bigint"))
        )
        (radii,) = aggregate_per_list(members, len(lists), F.max("distance"))
        return cls(lists, *split_cells(members, block_rows), radii, block_rows)

    @classmethod
    def learn(
        cls, members: DataFrame, size: int, block_rows: int = BLOCK_ROWS
    ) -> "ListedMembers":
        """Index `size` members into coarsely trained lists. About 2 * sqrt(n) lists balance selection and scan cost.

        Lists that are too large for one task are split into cells, which bounds the number of vectors scanned together.
        """
        num_lists = min(math.ceil(2 * math.sqrt(size)), MAX_LISTS)
        lists = train_lists(
            members.withColumn("weight", F.lit(1)), num_lists, min_gain=0.1
        )
        return cls.of(lists, lists.assign(members), block_rows)


def deduplicate_members(vectors: DataFrame, count: int) -> DataFrame:
    """Deduplicate `(id, key, ...)` rows by key, keeping the `count` lowest ids, as no others can rank in the top k."""
    first_values = [
        F.first(name).alias(name)
        for name in vectors.columns
        if name not in ("id", "key")
    ]
    lowest_id_rows = top_n_per_key(vectors, ["key"], ["id"], count)
    return lowest_id_rows.groupBy("key").agg(
        F.sort_array(F.collect_list("id")).alias("ids"), *first_values
    )


def exact_matches(
    queries: DataFrame, members: DataFrame, count: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return matches that include each query's exact `count` nearest ids. Both inputs should be materialised.

    The smaller side is broadcast if it fits in one block. Otherwise members are indexed into lists: probing a query's
    nearest lists gives an upper bound on its neighbour distances, and lists entirely beyond that bound are pruned.
    """
    num_members = members.count()
    num_queries = queries.count()
    if min(num_members, num_queries) <= block_rows:
        return (
            _search_broadcast_queries
            if num_queries < num_members
            else _search_broadcast_members
        )(queries, members, count)

    nonzero_queries = queries.where(is_nonzero_vector("embedding"))
    nonzero_members = members.where(is_nonzero_vector("embedding"))
    index = ListedMembers.learn(nonzero_members, num_members, block_rows)
    # Vectors are distinct, so each side has at most one zero vector.
    partial_matches = [
        search_with_pruning(nonzero_queries, index, count),
        _search_broadcast_members(
            nonzero_queries, members.where(~is_nonzero_vector("embedding")), count
        ),
        _search_broadcast_queries(
            queries.where(~is_nonzero_vector("embedding")), members, count
        ),
    ]
    return reduce(DataFrame.unionByName, partial_matches)


def search_probed_lists(
    queries: DataFrame, index: ListedMembers, probes: int, count: int
) -> DataFrame:
    """Return the best matches in each query's `probes` nearest lists. `rank` is the source list's 0-based rank."""
    list_probes = _assign_probes(queries, index, probes)
    initial_matches = _scan(list_probes, index, count)
    if not index.levels:
        return initial_matches
    return _scan(
        checkpoint(
            list_probes.drop("bound").join(
                _bounds(queries, initial_matches, count), "key"
            )
        ),
        index,
        count,
    )


def search_with_pruning(
    queries: DataFrame, index: ListedMembers, count: int, radius_factor: float = 1.0
) -> DataFrame:
    """Like `search_probed_lists`, but probe every list that could contain one of the query's `count` nearest ids.

    The number of probes therefore adapts to each query. A `radius_factor` below 1 scales down each list's radius,
    which prunes more lists but may miss neighbours near a list boundary.
    """
    initial_matches = checkpoint(
        _scan(_assign_probes(queries, index, _INITIAL_PROBES), index, count)
    )
    candidate_lists = index.lists.within(
        F.col("bound"), 1 - np.cos(radius_factor * angle(1 - index.radii))
    )
    bounded = queries.select("key", "embedding").join(
        _bounds(queries, initial_matches, count), "key"
    )
    list_probes = checkpoint(bounded.withColumn("lists", candidate_lists)).select(
        *bounded.columns, F.inline("lists")
    )
    if index.levels:
        return _scan(list_probes, index, count)
    # No list was split into cells, so the initial probes already scanned their lists in full.
    return initial_matches.unionByName(
        _scan(list_probes.where(F.col("rank") >= _INITIAL_PROBES), index, count)
    )


def rank_neighbours(anchors: DataFrame, matches: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` nearest other ids for each `(anchor_id, key, ...)` row, with `position` and `distance`.

    `matches` must contain `limit + 1` ids per key, since the anchor itself may be among them.
    """
    neighbours = F.slice(
        F.filter("nearest", lambda match: ~match["id"].eqNullSafe(F.col("anchor_id"))),
        1,
        limit,
    )
    return (
        anchors.join(
            prepare_skew_join_lookup(collect_nearest_per_key(matches, limit + 1)), "key"
        )
        .select(*anchors.columns, F.posexplode(neighbours).alias("index", "match"))
        .select(
            *anchors.columns,
            (F.col("index") + 1).alias("position"),
            "match.id",
            "match.distance"
        )
    )


def collect_nearest_per_key(matches: DataFrame, count: int) -> DataFrame:
    """Aggregate each key's top `count` matches into a sorted array column, `nearest`."""
    top_matches = top_n_per_key(
        matches, ["key"], [F.asc_nulls_last("distance"), "id"], count
    )
    entry = F.struct(F.isnull("distance").alias("unknown"), "distance", "id")
    return top_matches.groupBy("key").agg(
        F.sort_array(F.collect_list(entry)).alias("nearest")
    )


def _search_broadcast_members(
    queries: DataFrame, members: DataFrame, count: int
) -> DataFrame:
    broadcast_members = queries.sparkSession.sparkContext.broadcast(
        members.select("embedding", "ids").toArrow()
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_top_k_members(
                pa.table(batch), broadcast_members.value, count
            )

    queries_to_scan = queries if len(broadcast_members.value) else queries.limit(0)
    return _explode_ids(
        _with_null_rank(queries_to_scan).mapInArrow(search, _TOP_K_MEMBERS_DDL)
    )


def _search_broadcast_queries(
    queries: DataFrame, members: DataFrame, count: int
) -> DataFrame:
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(
        _with_null_rank(queries).toArrow()
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_top_k_members(
                broadcast_queries.value, pa.table(batch), count
            )

    members_to_scan = members if len(broadcast_queries.value) else members.limit(0)
    return _explode_ids(
        members_to_scan.select("embedding", "ids").mapInArrow(
            search, _TOP_K_MEMBERS_DDL
        )
    )


def _assign_probes(queries: DataFrame, index: ListedMembers, probes: int) -> DataFrame:
    nearest_lists = F.posexplode(index.lists.nearest(probes)).alias("rank", "list_id")
    return queries.select(
        "key", "embedding", F.lit(None).cast("double").alias("bound"), nearest_lists
    )


def _bounds(queries: DataFrame, matches: DataFrame, count: int) -> DataFrame:
    """Compute an upper `bound` on the distance from each query to its `count`-th nearest id."""
    kth_distance = F.coalesce(F.get("nearest", count - 1)["distance"], F.lit(2.0))
    nearest_per_query = queries.select("key").join(
        collect_nearest_per_key(matches, count), "key", "left"
    )
    return nearest_per_query.select(
        "key", (kth_distance + _PRUNING_TOLERANCE).alias("bound")
    )


def _scan(list_probes: DataFrame, index: ListedMembers, count: int) -> DataFrame:
    """Search each probed list's cells that overlap the distance bound, or the nearest few if there is no bound."""

    def search(queries: pa.Table, members: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _find_top_k_members(queries, members, count), _top_k_members_arrow_schema()
        )

    root_probes = list_probes.withColumn("cell", F.col("list_id").cast("bigint"))
    leaf_probes = route_to_leaf_cells(
        root_probes, index.levels, _INITIAL_PROBES, index.block_rows
    )
    members = index.members.select("cell", "embedding", "ids")
    return _explode_ids(
        cogroup_by_cell(
            leaf_probes, members, search, _TOP_K_MEMBERS_DDL, index.block_rows
        )
    )


def _find_top_k_members(
    queries: pa.Table, members: pa.Table, count: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `count` members by distance, then lowest id. These contain all of its nearest ids.

    If a query has a `bound`, members beyond it are pruned, since enough closer ones are known to exist.
    """
    if not len(members):
        return
    members = members.take(pc.sort_indices(pc.list_element(members["ids"], 0)))
    member_matrix = to_normalized_matrix(members["embedding"])
    k = min(count, len(members))
    for batch in queries.to_batches(_MATMUL_BATCH_ROWS) if len(queries) else ():
        similarities = to_normalized_matrix(batch["embedding"]) @ member_matrix.T
        bounds = np.full(len(batch), np.nan)
        if "bound" in batch.column_names:
            bounds = batch["bound"].to_numpy(zero_copy_only=False)
        active_idx = np.flatnonzero(
            ~(rounded_distance(similarities.max(axis=1)) > bounds)
        )
        distances = rounded_distance(similarities[active_idx])
        quantised = np.rint(np.nan_to_num(distances, nan=3.0) * 10**DISTANCE_DECIMALS)
        member_idx = np.argpartition(
            quantised * len(members) + np.arange(len(members)), k - 1, axis=1
        )[:, :k].ravel()
        query_idx = np.repeat(active_idx, k)
        distances = distances[np.repeat(np.arange(len(active_idx)), k), member_idx]
        within_bound = ~(distances > bounds[query_idx])
        if not within_bound.any():
            continue
        query_idx = query_idx[within_bound]
        member_idx = member_idx[within_bound]
        distances = distances[within_bound]
        match_columns = [
            members["ids"].take(member_idx).combine_chunks(),
            pa.array(distances, from_pandas=True),
        ]
        yield pa.record_batch(
            [*batch.select(["key", "rank"]).take(query_idx).columns, *match_columns],
            _top_k_members_arrow_schema(),
        )


def _top_k_members_arrow_schema() -> pa.Schema:
    return pa.schema(
        {
            "key": pa.string(),
            "rank": pa.int32(),
            "ids": pa.list_(pa.int64()),
            "distance": pa.float64(),
        }
    )


def _with_null_rank(queries: DataFrame) -> DataFrame:
    return queries.select("key", "embedding", F.lit(None).cast("int").alias("rank"))


def _explode_ids(top_members: DataFrame) -> DataFrame:
    return top_members.select("key", "rank", F.explode("ids").alias("id"), "distance")
