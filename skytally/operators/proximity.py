"""Single-linkage clustering of locations by distance, without enumerating all nearby pairs.

Space is divided into cubic grid cells small enough that all points in a cell are linked. Two nearby cells are linked
if any point in one is within the distance threshold of any point in the other. Each cell's bounding box and a few
sample points (*witnesses*) almost always decide this. Unresolved cells are subdivided until they are decided, so the
result is exact, and a million co-located points cost no more than a million scattered ones.
"""

import itertools
import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.geo import cartesian_km, chord_km, is_valid_coordinate
from skytally.operators.components import connected_components
from skytally.operators.frames import prepare_skew_join_lookup
from skytally.operators.keys import top_n_per_key
from skytally.sources.files import checkpoint

_AXES = "xyz"
# Linked cells are at most two apart per axis, and five consecutive cells span exactly two blocks of four.
_SEARCH_RADIUS_CELLS = 2
_CELLS_PER_BLOCK = 4


def group_nearby_locations(
    locations: DataFrame, radius_km: float = 2.0, witnesses: int = 16
) -> DataFrame:
    """Return each location's `group_id` (the lowest id in its connected component) and `group_size`."""
    max_distance = chord_km(radius_km)
    gridded = locations.withColumns(cartesian_km("latitude", "longitude")).withColumn(
        "cell", _grid_box_index(max_distance, level=0)
    )
    is_valid = is_valid_coordinate(F.col("latitude"), F.col("longitude"))
    points = gridded.filter(is_valid)

    edges = _find_linked_cells(
        points.select("cell", *_AXES).distinct(), max_distance, witnesses
    )
    cells = (
        points.groupBy("cell")
        .agg(F.min("id").alias("lowest_id"), F.count("*").alias("members"))
        .join(connected_components(edges).toDF("cell", "component"), "cell", "left")
        .withColumn("component", F.coalesce("component", "cell"))
    )
    groups = cells.groupBy("component").agg(
        F.min("lowest_id").alias("group_id"), F.sum("members").alias("group_size")
    )
    grouped = points.join(
        cells.join(prepare_skew_join_lookup(groups), "component"), "cell"
    )
    singletons = gridded.filter(~is_valid).withColumns(
        {"group_id": F.col("id"), "group_size": F.lit(1).cast("bigint")}
    )
    columns = ["id", "name", "group_id", "group_size"]
    return grouped.select(columns).unionByName(singletons.select(columns))


def _find_linked_cells(
    points: DataFrame, max_distance: float, witnesses: int
) -> DataFrame:
    pairs = _find_candidate_pairs(
        checkpoint(_summarise_boxes(points, max_distance, 0, witnesses))
    )
    edges_by_level = []
    for level in itertools.count(1):
        evaluated = checkpoint(_evaluate_box_pairs(pairs, max_distance))
        edges_by_level.append(evaluated.filter("linked").select("a", "b"))
        unresolved = evaluated.filter(~F.col("linked")).join(
            edges_by_level[-1], ["a", "b"], "left_anti"
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.union, edges_by_level)
        points = checkpoint(
            points.join(
                unresolved.select(F.explode(F.array("a", "b")).alias("cell")),
                "cell",
                "semi",
            )
        )
        child_boxes = checkpoint(
            _summarise_boxes(points, max_distance, level, witnesses)
        ).select("summary.parent", "summary")
        pairs = unresolved.join(child_boxes.toDF("box_a", "first"), "box_a").join(
            child_boxes.toDF("box_b", "second"), "box_b"
        )


def _grid_box_index(max_distance: float, level: int) -> Column:
    """Return a point's grid index after halving the cell size `level` times. A cell's diagonal is `max_distance`."""
    cell_size = max_distance / math.sqrt(3)
    return F.struct(
        *(F.floor(F.col(axis) / cell_size * 2.0**level).alias(axis) for axis in _AXES)
    )


def _summarise_boxes(
    points: DataFrame, max_distance: float, level: int, witnesses: int
) -> DataFrame:
    gridded = points.withColumns(
        {
            "box": _grid_box_index(max_distance, level),
            "parent": _grid_box_index(max_distance, level - 1),
        }
    )
    key_cols = ["cell", "parent", "box"]
    bounds = gridded.groupBy(*key_cols).agg(
        F.count("*").alias("points"),
        F.struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
        F.struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
    )
    sampled_points = top_n_per_key(gridded, key_cols, [F.xxhash64(*_AXES)], witnesses)
    samples_per_box = sampled_points.groupBy(*key_cols).agg(
        F.collect_list(F.struct(*_AXES)).alias("witnesses")
    )
    return bounds.join(samples_per_box, key_cols).select(F.struct("*").alias("summary"))


def _find_candidate_pairs(cells: DataFrame) -> DataFrame:
    """Return the unique pairs of cells close enough to be linked, using a self-join on blocks of at most 64 cells."""

    def block_key(offsets: tuple[int, ...]) -> Column:
        shifted_indices = (
            F.col("summary.cell")[axis] + offset for axis, offset in zip(_AXES, offsets)
        )
        return F.array(
            *(F.floor(index / _CELLS_PER_BLOCK) for index in shifted_indices)
        )

    corners = itertools.product(
        (-_SEARCH_RADIUS_CELLS, _SEARCH_RADIUS_CELLS), repeat=len(_AXES)
    )
    left = cells.select(
        F.col("summary").alias("first"), block_key((0, 0, 0)).alias("block")
    )
    right = cells.select(
        F.col("summary").alias("second"),
        F.explode(F.array(*map(block_key, corners))).alias("block"),
    )
    return left.join(right, "block").filter(F.col("first.cell") < F.col("second.cell"))


def _evaluate_box_pairs(pairs: DataFrame, max_distance: float) -> DataFrame:
    """Return the box pairs that are either confirmed as `linked` or still unresolved."""
    first, second = F.col("first"), F.col("second")

    def is_in_range(deltas: list[Column]) -> Column:
        return sum(delta * delta for delta in deltas) <= max_distance * max_distance

    def axis_gap(axis: str) -> Column:
        return F.greatest(
            first.low[axis] - second.high[axis],
            second.low[axis] - first.high[axis],
            F.lit(0.0),
        )

    def has_neighbour_in_second(point: Column) -> Column:
        return F.exists(
            second.witnesses,
            lambda other: is_in_range([point[axis] - other[axis] for axis in _AXES]),
        )

    is_fully_sampled = (F.size(first.witnesses) == first.points) & (
        F.size(second.witnesses) == second.points
    )
    return (
        pairs.filter(is_in_range([axis_gap(axis) for axis in _AXES]))
        .withColumn("linked", F.exists(first.witnesses, has_neighbour_in_second))
        .filter(F.col("linked") | ~is_fully_sampled)
        .select(first.cell, second.cell, first.box, second.box, "linked")
        .toDF("a", "b", "box_a", "box_b", "linked")
    )
