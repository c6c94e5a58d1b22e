"""Test proximity grouping against a brute-force pairwise comparison."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytally.operators.components import connected_components
from skytally.operators.proximity import group_nearby_locations
from skytally.schemas import LOCATIONS
from tests.helpers import collect_by_key, make_df

DEGREES_PER_KM = 1 / 111.19493


def brute_force_groups(points: np.ndarray) -> dict[int, tuple[int, int]]:
    lat, lon = np.radians(points).T
    haversine = np.sin((lat[:, None] - lat) / 2) ** 2
    haversine += (
        np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    is_valid = (abs(points) <= [90, 180]).all(axis=1)
    adjacency = (haversine <= np.sin(1 / 6371) ** 2) & is_valid & is_valid[
        :, None
    ] | np.eye(len(points), dtype=bool)
    labels = np.arange(len(points))
    while (
        (min_labels := np.where(adjacency, labels, len(points)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return {
        location_id: (label, np.sum(labels == label))
        for location_id, label in enumerate(labels)
    }


def collect_nearby_groups(
    spark, points: np.ndarray, **options
) -> dict[int, tuple[int, int]]:
    records = (
        dict(id=location_id, name=str(location_id), latitude=lat, longitude=lon)
        for location_id, (lat, lon) in enumerate(points)
    )
    return collect_by_key(
        group_nearby_locations(make_df(spark, LOCATIONS, records), **options),
        "id",
        "group_id",
        "group_size",
    )


@pytest.mark.parametrize("witnesses", [1, 16])
def test_nearby_groups_match_brute_force(spark, witnesses):
    rng = np.random.default_rng(3)
    clusters = np.repeat(
        rng.uniform(0, 22 * DEGREES_PER_KM, (45, 2)), 8, axis=0
    ) + rng.normal(0, 0.15 * DEGREES_PER_KM, (360, 2))
    chain = [(10 + step * 1.999 * DEGREES_PER_KM, 20) for step in range(40)] + [
        (10 - 2.001 * DEGREES_PER_KM, 20)
    ]
    antimeridian = [(-5, 179.995), (-5, -179.995), (-5, 180), (-5, -180)]
    pole = [(90, 0), (90, 77), (89.992, 10), (89.992, -170)]
    out_of_range = [(95, 10), (95, 10), (-5, 180.001)]
    points = np.round(
        np.vstack([clusters, chain, antimeridian, pole, out_of_range, [(1, 1)] * 50]), 6
    )
    assert collect_nearby_groups(
        spark, points, witnesses=witnesses
    ) == brute_force_groups(points)


def test_long_chain_and_star_graphs_each_form_one_component(spark):
    chain_edges_df = spark.range(500).select(
        F.col("id").alias("a"), (F.col("id") + 1).alias("b")
    )
    star_edges_df = spark.range(1000, 1500).select(
        F.lit(2000).alias("a"), F.col("id").alias("b")
    )
    components = collect_by_key(
        connected_components(chain_edges_df.union(star_edges_df)), "node", "component"
    )
    assert len(components) == 1002
    assert (
        len(set(components.values()))
        == len({(node <= 500, label) for node, label in components.items()})
        == 2
    )
    assert all(
        label <= node and components[label] == label
        for node, label in components.items()
    )
