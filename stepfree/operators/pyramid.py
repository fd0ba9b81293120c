"""Exact spatial queries over a multi-resolution grid pyramid.

A search starts with coarse cells and expands only those that can't be resolved from their summary. Expanding a cell
yields at most 16 child cells or 64 points, which avoids all-pairs comparisons in dense areas.
Inputs must have non-null integer coordinates ``x_m`` and ``y_m``.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepfree.operators.dedup import first_per_key
from stepfree.operators.grid import (
    CELL_COLUMNS,
    squared_distance,
    replicate_to_neighbor_cells,
)
from stepfree.operators.joins import lookup_join, measured
from stepfree.storage.scratch import materialize

POSITION_COLUMNS = ["x_m", "y_m"]

# A cell at zoom z is 2^z meters wide and splits into 4 x 4 cells at the next zoom level.
ZOOM_STEP = 2
COARSEST_ZOOM = 63

# Cells are subdivided until each contains at most this many sites.
SITES_PER_CELL = 64


def sum_within_radius(
    sites: DataFrame, radius: int, weight_cols: Sequence[str]
) -> DataFrame:
    """For each site, sum ``weight_cols`` over all sites within ``radius``, including the site itself.

    ``sites`` must have one row per position. It is read several times, so it should be materialized. Cells
    entirely within the radius contribute their subtotals without being expanded.
    """
    zooms = _select_zoom_levels(sites, max(radius.bit_length(), 1))
    sum_exprs = [F.sum(name).alias(name) for name in weight_cols]
    frontier = _start(sites.select(*POSITION_COLUMNS), zooms[0])
    partial_sums = []
    for parent_zoom, child_zoom in pairwise(zooms):
        candidate_cells = _join_cell_summaries(
            frontier, _summarize_child_cells(sites, parent_zoom, child_zoom, sum_exprs)
        )
        is_contained = _max_squared_distance_to_box() <= radius**2
        partial_sums.append(
            candidate_cells.filter(is_contained).select(*POSITION_COLUMNS, *weight_cols)
        )
        frontier = candidate_cells.filter(
            ~is_contained & (_min_squared_distance_to_box() <= radius**2)
        ).select(*POSITION_COLUMNS, "child.*")
    return (
        reduce(DataFrame.union, partial_sums).groupBy(*POSITION_COLUMNS).agg(*sum_exprs)
    )


def find_nearest_higher_grade(points: DataFrame, key: str, grade_col: str) -> DataFrame:
    """Find each point's nearest neighbor with a strictly higher grade, at any distance. Ties go to the lower key.

    Adds ``nearest_key``, ``nearest_grade`` and ``distance_m``, which are null if no point has a higher grade.
    """
    query_cols = [*POSITION_COLUMNS, grade_col]
    sites = materialize(points.groupBy(*query_cols).agg(F.min(key).alias(key)))
    zooms = _select_zoom_levels(sites, _covering_zoom(sites))
    max_grade_site = F.max(F.struct(grade_col, *POSITION_COLUMNS)).alias("best")
    frontier = _start(sites.select(*query_cols), zooms[0])
    for parent_zoom, child_zoom in pairwise(zooms[:-1]):
        cells = _summarize_child_cells(sites, parent_zoom, child_zoom, [max_grade_site])
        candidate_cells = _join_cell_summaries(frontier, cells).filter(
            F.col("best")[grade_col] > F.col(grade_col)
        )
        # Each cell's highest-grade site is a valid match, so prune cells that lie beyond the nearest of these sites.
        upper_bound = F.min(
            squared_distance(F.col("best.x_m"), F.col("best.y_m"))
        ).over(Window.partitionBy(*query_cols))
        remaining_cells = candidate_cells.withColumn("bound", upper_bound).filter(
            _min_squared_distance_to_box() <= F.col("bound")
        )
        frontier = remaining_cells.select(*query_cols, "child.*")

    candidate_sites = sites.select(
        *_cell_at(zooms[-2]),
        F.struct(*POSITION_COLUMNS).alias("offer"),
        F.col(key).alias("nearest_key"),
        F.col(grade_col).alias("nearest_grade"),
    )
    higher_grade_pairs = lookup_join(frontier, candidate_sites, CELL_COLUMNS).filter(
        F.col("nearest_grade") > F.col(grade_col)
    )
    distances = higher_grade_pairs.withColumn(
        "apart", squared_distance(F.col("offer.x_m"), F.col("offer.y_m"))
    )
    nearest = first_per_key(
        distances,
        query_cols,
        ["apart", "nearest_key"],
        ["nearest_key", "nearest_grade", "apart"],
    )
    joined = lookup_join(points, nearest, query_cols, "left")
    return joined.select(
        *points.columns,
        "nearest_key",
        "nearest_grade",
        F.sqrt("apart").alias("distance_m"),
    )


def _covering_zoom(sites: DataFrame) -> int:
    """Return the zoom level at which any site's 3 x 3 cell neighborhood contains all sites."""
    ranges = sites.agg(
        *(F.array(F.min(axis), F.max(axis)) for axis in POSITION_COLUMNS)
    ).first()
    extent = max((high - low for low, high in ranges if low is not None), default=0)
    return min(max(extent.bit_length(), 1), COARSEST_ZOOM)


def _select_zoom_levels(sites: DataFrame, start_zoom: int) -> list[int]:
    """Return zoom levels from ``start_zoom`` down to the first with no dense cell, then 0 (individual positions)."""
    zooms = list(range(start_zoom, 0, -ZOOM_STEP))
    cells = sites.select(
        F.inline(
            F.array(
                *(
                    F.struct(F.lit(zoom).alias("zoom"), *_cell_at(zoom))
                    for zoom in zooms
                )
            )
        )
    )
    dense_cells = (
        cells.groupBy("zoom", *CELL_COLUMNS)
        .count()
        .filter(F.col("count") > SITES_PER_CELL)
    )
    finest_dense_zoom = dense_cells.agg(F.min("zoom")).first()[0]
    finest_zoom = (
        start_zoom if finest_dense_zoom is None else finest_dense_zoom - ZOOM_STEP
    )
    return [*(zoom for zoom in zooms if zoom >= finest_zoom), 0]


def _cell_at(zoom: int) -> list[Column]:
    return [
        F.shiftright(axis, zoom).alias(name)
        for axis, name in zip(POSITION_COLUMNS, CELL_COLUMNS, strict=True)
    ]


def _join_cell_summaries(frontier: DataFrame, cells: DataFrame) -> DataFrame:
    # A salted join reads its left side twice, so materialize it to avoid recomputing all earlier levels.
    summaries = measured(cells)
    return lookup_join(
        frontier if summaries.is_small else materialize(frontier),
        summaries,
        CELL_COLUMNS,
    )


def _start(query_points: DataFrame, zoom: int) -> DataFrame:
    return replicate_to_neighbor_cells(query_points.select("*", *_cell_at(zoom)))


def _summarize_child_cells(
    sites: DataFrame, parent_zoom: int, child_zoom: int, agg_exprs: Sequence[Column]
) -> DataFrame:
    """Aggregate sites by parent and ``child`` cell, including the bounding box of each child cell's sites."""
    bbox = [F.min("x_m").alias("west"), F.max("x_m").alias("east")]
    bbox += [F.min("y_m").alias("south"), F.max("y_m").alias("north")]
    return sites.groupBy(
        *_cell_at(parent_zoom), F.struct(*_cell_at(child_zoom)).alias("child")
    ).agg(*bbox, *agg_exprs)


def _min_squared_distance_to_box() -> Column:
    return squared_distance(
        F.greatest("west", F.least("x_m", "east")),
        F.greatest("south", F.least("y_m", "north")),
    )


def _max_squared_distance_to_box() -> Column:
    corners = [(x, y) for x in ("west", "east") for y in ("south", "north")]
    return F.greatest(*(squared_distance(F.col(x), F.col(y)) for x, y in corners))
