"""Measure the recall and scan cost of a cosine search that probes only the nearest inverted lists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.operators.keys import top_n_per_key
from skytally.operators.neighbours import (
    ListedMembers,
    collect_nearest_per_key,
    search_with_pruning,
)
from skytally.sources.files import checkpoint


def count_hits_by_rank(
    queries: DataFrame, index: ListedMembers, limit: int
) -> DataFrame:
    """Return `(rank, hits)`: the number of true neighbours gained by also probing each anchor's `rank`-th list.

    Queries are `(key, embedding, anchors)` rows and must be in the index. A hit is any match no farther than the true
    `limit`-th neighbour. The exact search probes every list that contains a hit, so one search covers all ranks.
    """
    matches = checkpoint(search_with_pruning(queries, index, limit + 1))
    bounds = collect_nearest_per_key(matches, limit + 1).select(
        "key", F.element_at("nearest", -1)["distance"].alias("bound")
    )
    within_bound = matches.join(bounds, "key").filter(
        F.col("distance") <= F.col("bound")
    )
    first_hits = top_n_per_key(within_bound, ["key"], ["rank"], limit + 1)
    ranks = first_hits.groupBy("key").agg(
        F.sort_array(F.collect_list("rank")).alias("ranks")
    )
    # Skip the first hit, which accounts for the anchor itself.
    hits = ranks.select("key", F.explode(F.slice("ranks", 2, limit)).alias("rank"))
    return (
        hits.join(queries.select("key", "anchors"), "key")
        .groupBy("rank")
        .agg(F.sum("anchors").alias("hits"))
    )


def compute_recall_by_probes(
    queries: DataFrame,
    index: ListedMembers | None,
    vectors: DataFrame,
    probe_counts: Sequence[int],
    limit: int,
) -> DataFrame:
    """Return `(probes, anchors, recall, scanned_share)` per probe count. `vectors` holds each vector's `list_id`."""
    metrics = queries.select(
        "anchors",
        *(F.lit(None).cast("bigint").alias(name) for name in ("rank", "hits", "read"))
    )
    if index is not None:
        list_sizes = F.broadcast(vectors.groupBy("list_id").count())
        ranked_lists = F.posexplode(index.lists.nearest(len(index.lists))).alias(
            "rank", "list_id"
        )
        probed_lists = queries.select("anchors", ranked_lists).join(
            list_sizes, "list_id"
        )
        scan_counts = probed_lists.select(
            "rank", (F.col("anchors").cast("double") * F.col("count")).alias("read")
        )
        for metric_df in (scan_counts, count_hits_by_rank(queries, index, limit)):
            metrics = metrics.unionByName(metric_df, allowMissingColumns=True)

    def cumulative_fraction(probes: int, metric: str) -> Column:
        return F.try_divide(
            F.sum(F.when(F.col("rank") < probes, F.col(metric)).otherwise(0)),
            F.sum(metric),
        )

    rows = (
        F.struct(
            F.lit(probes).alias("probes"),
            F.coalesce(F.sum("anchors"), F.lit(0)).alias("anchors"),
            cumulative_fraction(probes, "hits").alias("recall"),
            cumulative_fraction(probes, "read").alias("scanned_share"),
        )
        for probes in probe_counts
    )
    return metrics.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
