"""Exact nearest-neighbour search on the globe, using dual traversal of hierarchical grids.

Query and target points are grouped into bounding boxes by grid cell, from coarse to fine. Each
query cell prunes target cells whose minimum distance exceeds another's maximum distance. This
leaves a few candidates per query point, whether it lies in a dense cluster or is isolated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, lit

from lanewright.functions.geo import EARTH_RADIUS_MILES, great_circle_miles, unit_vector
from lanewright.operators.joins import lookup_join
from lanewright.operators.ranking import first_row_per_group
from lanewright.sources.scratch import materialize_all

# The finest grid has 2**30 columns. Coarser grids drop low bits: dropping 31 leaves a single cell,
# and each finer level splits a cell into 8 x 8.
_GRID_BITS = 30
_LEVELS = range(31, 0, -3)
_TARGETS_PER_CELL = 32


def nearest_targets(queries: DataFrame, targets: DataFrame, decimals: int) -> DataFrame:
    """Return each query row with its nearest ``target`` and the distance in ``miles``.

    Both inputs need ``lat`` and ``lon``. Distances are compared to ``decimals`` places, with ties
    broken by the lowest ``target``. The result is empty if there are no targets.
    """
    query_points, target_points = materialize_all(
        _with_grid_coordinates(queries.select("lat", "lon").distinct()),
        _with_grid_coordinates(
            targets.groupBy("lat", "lon").agg(F.min("target").alias("target"))
        ),
    )
    tolerance = 1.5 * 10**-decimals / EARTH_RADIUS_MILES
    leaf_level = _finest_level(target_points)

    cell_pairs = query_points.sparkSession.range(1).selectExpr(
        "id AS a_parent", "id AS b_parent"
    )
    for parent_level, level in zip(_LEVELS, _LEVELS[1 : _LEVELS.index(leaf_level) + 1]):
        cell_pairs = (
            lookup_join(
                cell_pairs,
                _bounding_boxes(target_points, "b", parent_level, level),
                ["b_parent"],
            )
            .join(_bounding_boxes(query_points, "a", parent_level, level), "a_parent")
            .withColumn(
                "sure",
                F.min(_max_box_distance()).over(Window.partitionBy("a_cell"))
                + tolerance,
            )
            .where(_min_box_distance() <= col("sure"))
            .selectExpr("a_cell AS a_parent", "b_cell AS b_parent")
        )

    target_cells = target_points.select(
        _cell_id(leaf_level).alias("b_parent"),
        "target",
        expr("lat AS lat_b"),
        expr("lon AS lon_b"),
    )
    query_cells = query_points.select(
        _cell_id(leaf_level).alias("a_parent"), "lat", "lon"
    )
    candidates = lookup_join(
        query_cells, cell_pairs.join(target_cells, "b_parent"), ["a_parent"]
    ).select(
        "lat",
        "lon",
        "target",
        great_circle_miles("lat", "lon", "lat_b", "lon_b").alias("miles"),
    )
    nearest = first_row_per_group(
        candidates, ["lat", "lon"], [F.round("miles", decimals), "target"]
    )
    return lookup_join(queries, nearest, ["lat", "lon"])


def _with_grid_coordinates(points: DataFrame) -> DataFrame:
    cells_per_degree = 2**_GRID_BITS / 360
    return points.withColumns(
        {
            "row": floor((col("lat") + 90) * cells_per_degree),
            "column": floor((col("lon") + 180) * cells_per_degree),
            **unit_vector(),
        }
    )


def _cell_id(level: int | str) -> Column:
    return expr(
        f"shiftleft(shiftright(row, {level}), 32) + shiftright(column, {level})"
    )


def _finest_level(targets: DataFrame) -> int:
    """Return the first level below the root at which no cell exceeds ``_TARGETS_PER_CELL``."""
    oversized_cells = (
        targets.withColumn("level", explode(lit(list(_LEVELS[:-1]))))
        .groupBy("level", _cell_id("level"))
        .count()
        .where(col("count") > _TARGETS_PER_CELL)
    )
    return (oversized_cells.agg(F.min("level")).first()[0] or _LEVELS[0]) + _LEVELS.step


def _bounding_boxes(
    points: DataFrame, side: str, parent_level: int, level: int
) -> DataFrame:
    cell_cols = [
        _cell_id(parent_level).alias(f"{side}_parent"),
        _cell_id(level).alias(f"{side}_cell"),
    ]
    bounds = [
        f"{agg}({axis}) AS {side}_{agg}_{axis}"
        for agg in ("min", "max")
        for axis in "xyz"
    ]
    return points.groupBy(*cell_cols).agg(*map(expr, bounds))


def _min_box_distance() -> Column:
    """Return a lower bound on the distance between points in bounding boxes a and b."""
    return _euclidean_norm("greatest(a_min_{0} - b_max_{0}, b_min_{0} - a_max_{0}, 0)")


def _max_box_distance() -> Column:
    """Return an upper bound on the distance between points in bounding boxes a and b."""
    return _euclidean_norm("greatest(a_max_{0} - b_min_{0}, b_max_{0} - a_min_{0})")


def _euclidean_norm(axis_template: str) -> Column:
    squares = (f"pow({axis_template.format(axis)}, 2)" for axis in "xyz")
    return expr(f"sqrt({' + '.join(squares)})")
