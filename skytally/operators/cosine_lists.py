"""Spherical k-means: partition vectors into inverted lists by nearest centroid, so that searches can prune most lists.

All functions here expect an `embedding` column of non-null, non-zero vectors.
"""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.stats import in_sample
from skytally.functions.vectors import (
    angle,
    from_matrix,
    to_matrix,
    to_normalized_matrix,
    normalize_rows,
)

# Every task holds all centroids, and about four times as many during initialisation: 8,192 x 384 doubles is 25 MB.
# Lists that are still too large for one task are split further; see `cells`.
MAX_LISTS = 2048
_OVERSAMPLING, _SEEDING_PASSES = 2, 2
_SAME_DIRECTION_TOLERANCE = 1e-12
_MATMUL_BATCH_ROWS = 1024


class CosineLists:
    """Trained centroids of the inverted lists. A list's id is the row index of its centroid."""

    def __init__(self, spark: SparkSession, centroids: np.ndarray):
        self.spark = spark
        # Match the stored float32 precision so that assignments are identical after reloading.
        self.centroids = centroids.astype(np.float32)
        self._shared = spark.sparkContext.broadcast(
            normalize_rows(self.centroids.astype(np.float64))
        )

    def __len__(self) -> int:
        return len(self.centroids)

    @classmethod
    def from_frame(cls, centroids: DataFrame) -> "CosineLists | None":
        centroid_table = centroids.toArrow().sort_by("list_id")
        return (
            cls(centroids.sparkSession, to_matrix(centroid_table["centroid"]))
            if len(centroid_table)
            else None
        )

    def to_frame(self) -> DataFrame:
        columns = {
            "list_id": np.arange(len(self), dtype=np.int32),
            "centroid": from_matrix(self.centroids),
        }
        return self.spark.createDataFrame(pa.table(columns))

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Add each vector's nearest `list_id` and its cosine `distance` to that list's centroid."""
        broadcast_centroids = self._shared

        @F.arrow_udf("struct<list_id:int,distance:double>")
        def find_nearest_list(embeddings: pa.Array) -> pa.Array:
            best_matches = [
                (block.argmax(axis=1), block.max(axis=1))
                for block in _iter_cosine_similarities(
                    embeddings, broadcast_centroids.value
                )
            ]
            list_ids, similarities = map(np.concatenate, zip(*best_matches))
            return pa.StructArray.from_arrays(
                [list_ids.astype(np.int32), 1 - similarities], ["list_id", "distance"]
            )

        return vectors.withColumn("_nearest", find_nearest_list("embedding")).select(
            *vectors.columns, "_nearest.*"
        )

    def nearest(self, k: int) -> Column:
        """Return the ids of the `k` lists nearest to `embedding`, nearest first."""
        broadcast_centroids = self._shared

        @F.arrow_udf("array<int>")
        def find_top_k_lists(embeddings: pa.Array) -> pa.Array:
            ranked_ids = [
                _argsort_by_similarity(block)[:, :k]
                for block in _iter_cosine_similarities(
                    embeddings, broadcast_centroids.value
                )
            ]
            return from_matrix(np.concatenate(ranked_ids))

        return find_top_k_lists("embedding")

    def nearest_to(self, vector: Sequence[float]) -> list[int]:
        """Return all list ids sorted by distance to `vector`, nearest first."""
        return _argsort_by_similarity(np.array([vector]) @ self.centroids.T)[0].tolist()

    def within(self, max_distance: Column, radii: np.ndarray) -> Column:
        """Return `(rank, list_id)` for each list that may contain a vector within `max_distance` of `embedding`.

        `radii` holds each list's maximum member-to-centroid distance. By the triangle inequality, the angle from a query
        to any member is at least the angle to the centroid minus the list's angular radius.
        """
        broadcast_centroids = self._shared
        angular_radii = angle(1 - radii)

        @F.arrow_udf("array<struct<rank:int,list_id:int>>")
        def find_lists_in_range(embeddings: pa.Array, distances: pa.Array) -> pa.Array:
            max_angles = angle(1 - distances.to_numpy())
            results = []
            for block in _iter_cosine_similarities(
                embeddings, broadcast_centroids.value
            ):
                block_max_angles = max_angles[: len(block), None]
                max_angles = max_angles[len(block) :]
                order = _argsort_by_similarity(block)
                in_range = np.take_along_axis(
                    angle(block) - angular_radii <= block_max_angles, order, axis=1
                )
                ranks = np.nonzero(in_range)[1].astype(np.int32)
                entries = pa.StructArray.from_arrays(
                    [ranks, order[in_range]], ["rank", "list_id"]
                )
                offsets = np.concatenate([[0], in_range.sum(axis=1).cumsum()]).astype(
                    np.int32
                )
                results.append(pa.ListArray.from_arrays(offsets, entries))
            return pa.concat_arrays(results)

        return find_lists_in_range("embedding", max_distance)

    def member_sums(self, vectors: DataFrame) -> np.ndarray:
        """Sum each list's unit vectors, weighted by `weight`. Each task emits one partial sum per list."""
        broadcast_centroids = self._shared

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros_like(broadcast_centroids.value)
            for batch in batches:
                list_ids = [
                    block.argmax(axis=1)
                    for block in _iter_cosine_similarities(
                        batch["embedding"], broadcast_centroids.value
                    )
                ]
                weighted_vectors = (
                    to_normalized_matrix(batch["embedding"])
                    * batch["weight"].to_numpy()[:, None]
                )
                np.add.at(sums, np.concatenate(list_ids), weighted_vectors)
            nonzero_indices = np.flatnonzero(sums)
            yield pa.record_batch(
                {"cell": nonzero_indices, "value": sums.flat[nonzero_indices]}
            )

        partial_sums = vectors.select("embedding", "weight").mapInArrow(
            sum_partition, "cell bigint, value double"
        )
        totals = (
            partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
        )
        sums = np.zeros(self.centroids.shape)
        sums.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
        return sums


def train_lists(
    vectors: DataFrame, num_lists: int, min_gain: float = 0.03, max_passes: int = 1000
) -> CosineLists | None:
    """Train up to `num_lists` centroids on materialised, distinct `(embedding, weight)` rows. Return None if empty.

    Lloyd iterations run over all rows until the relative improvement in mean distance falls below `min_gain`. Raises
    `RuntimeError` if training has not converged after `max_passes`.
    """
    if not 0 < num_lists <= MAX_LISTS:
        raise ValueError(f"there must be 1 to {MAX_LISTS} lists, not {num_lists}")
    total_weight = vectors.agg(F.sum("weight")).first()[0]
    if not total_weight:
        return None
    lists = _init_centroids(
        vectors.select("embedding", "weight"), total_weight, num_lists
    )
    for _ in range(max_passes):
        sums = lists.member_sums(vectors)
        norms = np.linalg.norm(sums, axis=1)
        cost = total_weight - np.sum(sums * lists.centroids)
        updated_cost = total_weight - norms.sum()
        if cost - updated_cost <= min_gain * cost + 1e-6 * total_weight:
            return lists
        lists = CosineLists(
            lists.spark,
            normalize_rows(np.where(norms[:, None] > 0, sums, lists.centroids)),
        )
    raise RuntimeError(f"the cosine lists have not settled after {max_passes} passes")


def aggregate_per_list(
    df: DataFrame, num_lists: int, *aggregates: Column
) -> np.ndarray:
    """Return one array per aggregate, indexed by `list_id`, with 0 for empty lists."""
    list_stats = df.groupBy("list_id").agg(*aggregates).toArrow()
    values = np.zeros((len(aggregates), num_lists))
    values[:, list_stats["list_id"].to_numpy()] = [
        column.to_numpy() for column in list_stats.columns[1:]
    ]
    return values


def _init_centroids(
    vectors: DataFrame, total_weight: float, num_lists: int
) -> CosineLists:
    """Initialise centroids with k-means|| (Bahmani et al., 2012), sampling candidates by weighted distance in each pass.

    Sampling continues until there are enough distinct candidate directions, or every row's direction is covered.
    """
    row_cost = F.when(
        F.col("distance") > _SAME_DIRECTION_TOLERANCE,
        F.col("weight") * F.col("distance"),
    ).otherwise(0.0)
    distances_df = vectors.withColumn("distance", F.lit(1.0))
    total_cost = total_weight
    candidate_batches = []
    for pass_number in itertools.count(1):
        sample = distances_df.filter(
            in_sample(
                "embedding",
                row_cost * (_OVERSAMPLING * num_lists / total_cost),
                seed=pass_number,
            )
        ).toArrow()
        if not len(sample):
            continue
        candidate_batches.append(
            np.unique(to_normalized_matrix(sample["embedding"]), axis=0)
        )
        candidates = np.concatenate(candidate_batches)
        distances_df = CosineLists(vectors.sparkSession, candidates).assign(vectors)
        weights, list_costs = aggregate_per_list(
            distances_df, len(candidates), F.sum("weight"), F.sum(row_cost)
        )
        centroids = _kmeans_plus_plus(
            candidates[weights > 0], weights[weights > 0], num_lists
        )
        total_cost = float(list_costs.sum())
        if not total_cost or (
            pass_number >= _SEEDING_PASSES and len(centroids) == num_lists
        ):
            return CosineLists(vectors.sparkSession, np.array(centroids))


def _kmeans_plus_plus(
    candidates: np.ndarray, weights: np.ndarray, k: int
) -> list[np.ndarray]:
    """Select up to `k` centroids with k-means++, sampling by weighted distance to the nearest centroid so far."""
    order = np.lexsort(candidates.T)
    candidates = candidates[order]
    weights = weights[order]
    rng = np.random.default_rng(0)
    distances = np.full(len(candidates), 2.0)
    centroids = []
    while len(centroids) < k and distances.max() > _SAME_DIRECTION_TOLERANCE:
        costs = np.where(
            distances > _SAME_DIRECTION_TOLERANCE, distances * weights, 0.0
        )
        centroids.append(candidates[rng.choice(len(candidates), p=costs / costs.sum())])
        distances = np.minimum(distances, 1 - candidates @ centroids[-1])
    return centroids


def _iter_cosine_similarities(
    embeddings: pa.Array, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield cosine similarities to the centroids in batches, rounded so that equal vectors break ties consistently."""
    for start in range(0, len(embeddings), _MATMUL_BATCH_ROWS):
        yield np.round(
            to_normalized_matrix(embeddings.slice(start, _MATMUL_BATCH_ROWS))
            @ centroids.T,
            12,
        )


def _argsort_by_similarity(similarities: np.ndarray) -> np.ndarray:
    return np.argsort(-similarities, axis=1, kind="stable").astype(np.int32)
