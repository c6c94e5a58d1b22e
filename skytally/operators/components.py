"""Connected components by contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).

Each pass merges every node into the lowest-ranked of itself and its neighbours. Early passes rank by node id, which
collapses stars and cliques immediately. Later passes each rank by a newly seeded hash, which shrinks any graph by a
constant fraction per pass, so even a very long chain converges in a logarithmic number of passes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.operators.frames import (
    broadcast_if_small,
    salted_join,
    compute_num_partitions,
)
from skytally.sources.files import checkpoint

_MIN_LABEL_PASSES = 5
_LINKS_PER_TASK = 500_000
_BROADCAST_NODES = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Given materialised, undirected edges `(a, b)`, label each connected `node` with its `component`'s minimum node id."""
    edges = edges.filter(F.col("a") != F.col("b"))
    mappings = []
    while num_edges := edges.count():
        # The graph shrinks quickly, so scale the partition count to the remaining edges on each pass.
        num_partitions = compute_num_partitions(
            edges.sparkSession, num_edges, _LINKS_PER_TASK
        )
        edges = edges.coalesce(num_partitions)
        mappings.append(
            checkpoint(
                _select_merge_targets(edges, number=len(mappings)).coalesce(
                    num_partitions
                )
            )
        )
        edges = checkpoint(
            _contract_edges(
                edges, broadcast_if_small(mappings[-1], _BROADCAST_NODES)
            ).coalesce(num_partitions)
        )

    min_label_mappings = mappings[:_MIN_LABEL_PASSES]
    hash_mappings = mappings[_MIN_LABEL_PASSES:]
    if hash_mappings:
        min_label_mappings.append(
            _relabel_by_min_node(checkpoint(_compose_component_mappings(hash_mappings)))
        )
    return (
        _compose_component_mappings(min_label_mappings)
        if mappings
        else edges.toDF("node", "component")
    )


def _select_merge_targets(edges: DataFrame, number: int) -> DataFrame:
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
    if number < _MIN_LABEL_PASSES:
        return endpoints.groupBy("node").agg(
            F.min(F.least("a", "b")).alias("component")
        )

    def build_sort_key(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(number), endpoint).alias("hash"),
            F.col(endpoint).alias("end"),
        )

    return endpoints.groupBy("node").agg(
        F.min(F.least(build_sort_key("a"), build_sort_key("b")))["end"].alias(
            "component"
        )
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF("a", "new_a"), "a")
        .join(mapping.toDF("b", "new_b"), "b")
        .filter(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )


def _compose_component_mappings(mappings: list[DataFrame]) -> DataFrame:
    components = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        components = mapping.join(
            components.toDF("component", "final"), "component", "left"
        ).select("node", F.coalesce("final", "component").alias("component"))
    return components


def _relabel_by_min_node(components: DataFrame) -> DataFrame:
    min_nodes = components.groupBy("component").agg(F.min("node").alias("least"))
    return salted_join(components, min_nodes, "component", "node").select(
        "node", F.col("least").alias("component")
    )
