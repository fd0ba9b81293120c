"""Fixed-radius neighbor search using a square grid index.

Points must have non-null integer coordinates ``x_m`` and ``y_m``.
"""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepfree.operators.components import with_component
from stepfree.operators.joins import lookup_join, salted_join
from stepfree.storage.scratch import materialize

CELL_COLUMNS = ["cell_x", "cell_y"]

# Each point joins to every nearby point, so dense cells need a much lower salting threshold than a lookup join.
POINTS_PER_SALT = 1_000


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity, without casting to double."""
    return F.call_function("div", dividend, F.lit(divisor)) - (
        dividend % divisor < 0
    ).cast("bigint")


def cell_coordinates(cell_size: Column | int) -> dict[str, Column]:
    """Return the ``cell_x`` and ``cell_y`` expressions for square cells of the given size."""
    return {
        "cell_x": floor_divide(F.col("x_m"), cell_size),
        "cell_y": floor_divide(F.col("y_m"), cell_size),
    }


def squared_distance(other_x: Column, other_y: Column) -> Column:
    """Return the squared distance from a row's point to another point. Exact up to 90,000 km."""
    dx = F.col("x_m").cast("double") - other_x
    dy = F.col("y_m").cast("double") - other_y
    return dx * dx + dy * dy


def replicate_to_cells(df: DataFrame, offsets: Sequence[tuple[int, int]]) -> DataFrame:
    """Replicate each row to the cells at the given ``offsets`` from its own cell."""
    exploded_offsets = F.inline(
        F.expr(f"array({', '.join(f'struct{offset}' for offset in offsets)})")
    )
    shifted_cell = {
        "cell_x": F.col("cell_x") + F.col("_step_x"),
        "cell_y": F.col("cell_y") + F.col("_step_y"),
    }
    return (
        df.select("*", exploded_offsets.alias("_step_x", "_step_y"))
        .withColumns(shifted_cell)
        .drop("_step_x", "_step_y")
    )


def replicate_to_neighbor_cells(df: DataFrame) -> DataFrame:
    """Replicate each row to its own cell and the eight adjacent cells."""
    return replicate_to_cells(df, list(product((-1, 0, 1), repeat=2)))


def find_pairs_within_radius(
    points: DataFrame, key: str, radius: int, alike: Sequence[str]
) -> DataFrame:
    """Return pairs of points that match on the ``alike`` columns and lie within ``radius``, with ``distance_m``.

    The point with the lower ``key`` keeps its columns, and the other is nested in the ``other`` struct. Only points
    in the same or adjacent cells are compared, so the cost is linear in input points plus output pairs.
    """
    gridded = materialize(points.withColumns(cell_coordinates(max(radius, 1))))
    payload_cols = [name for name in points.columns if name not in alike]
    neighbors = replicate_to_neighbor_cells(
        gridded.select(*alike, *CELL_COLUMNS, F.struct(*payload_cols).alias("other"))
    )
    candidates = salted_join(
        gridded, neighbors, [*alike, *CELL_COLUMNS], rows_per_salt=POINTS_PER_SALT
    )
    distance_sq = squared_distance(F.col("other.x_m"), F.col("other.y_m"))
    pairs = candidates.filter(
        (F.col(key) < F.col("other")[key]) & (distance_sq <= radius**2)
    )
    return pairs.select(
        *points.columns, "other", F.sqrt(distance_sq).alias("distance_m")
    )


def with_spatial_component(points: DataFrame, key: str, radius: int) -> DataFrame:
    """Add a connected ``component`` id, treating points within ``radius`` of each other as connected.

    Cells are small enough that all points in a cell are neighbors. The graph therefore has one node per cell rather
    than per point, with at most 24 edges per node regardless of density. ``key`` must be a unique bigint.
    """
    gridded = materialize(
        points.withColumns(cell_coordinates(math.isqrt(radius**2 // 2) + 1))
    )
    cell_ids = gridded.groupBy(*CELL_COLUMNS).agg(F.min(key).alias("_anchor"))
    labeled_points = materialize(lookup_join(gridded, cell_ids, CELL_COLUMNS))
    east_edges = _build_cell_edges(
        labeled_points, radius, "x_m", "y_m", list(product((1, 2), range(-2, 3)))
    )
    north_edges = _build_cell_edges(
        labeled_points, radius, "y_m", "x_m", [(0, 1), (0, 2)]
    )
    return with_component(
        labeled_points, "_anchor", east_edges.union(north_edges)
    ).select(*points.columns, "component")


def _build_cell_edges(
    points: DataFrame,
    radius: int,
    axis: str,
    cross_axis: str,
    offsets: list[tuple[int, int]],
) -> DataFrame:
    """Build edges to neighboring cells in the positive direction of ``axis``.

    On each grid line, only a cell's outermost point can be closest to such a neighbor. The number of points a cell
    contributes to the join is therefore bounded by its width in meters.
    """
    line_bounds = points.groupBy(*CELL_COLUMNS, "_anchor", cross_axis).agg(
        F.min(axis).alias("_near"), F.max(axis).alias("_far")
    )
    sources = line_bounds.select(
        *CELL_COLUMNS,
        F.col("_anchor").alias("src"),
        F.col("_far").alias(axis),
        cross_axis,
    )
    target_point = F.struct(F.col("_near").alias(axis), cross_axis).alias("entry")
    targets = line_bounds.select(
        *CELL_COLUMNS, F.col("_anchor").alias("dst"), target_point
    )
    candidates = replicate_to_cells(sources, offsets).join(targets, CELL_COLUMNS)
    return candidates.filter(
        squared_distance(F.col("entry.x_m"), F.col("entry.y_m")) <= radius**2
    ).select("src", "dst")
