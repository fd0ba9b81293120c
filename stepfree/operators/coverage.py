"""Exact greedy selection for maximum coverage with circles, usually in a single pass over the points.

Each pass computes every site's gain in Spark and shortlists the top candidates. Their circles divide the plane
into regions, whose count is bounded by the square of the shortlist size regardless of the number of points, and
Spark aggregates the points by region. Sites are then selected from those aggregates while they provably beat
every site outside the shortlist. Once that no longer holds, the next pass resumes from the current selection.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepfree.operators.grid import (
    CELL_COLUMNS,
    cell_coordinates,
    squared_distance,
    replicate_to_neighbor_cells,
)
from stepfree.operators.pyramid import POSITION_COLUMNS, sum_within_radius
from stepfree.storage.scratch import materialize

SHORTLIST_SIZE = 256


class Choice(NamedTuple):
    """A selected point, with the count and total weight of the points it newly covers."""

    key: int
    x_m: int
    y_m: int
    points: int
    gain: float


def greedy_cover(
    points: DataFrame,
    key_col: str,
    weight_col: str,
    radius: int,
    picks: int,
    shortlist_size: int = SHORTLIST_SIZE,
) -> DataFrame:
    """Select up to ``picks`` points, each time taking the one whose circle contains the most uncovered weight.

    Ties go to the lowest bigint ``key_col``, and selection stops when no gain is positive. Weights may be negative.
    Returns ``pick_no``, the key column, ``newly_covered``, ``gain`` and ``cumulative_gain``.
    """
    aggregations = [
        F.min(key_col).alias("key"),
        F.count("*").alias("points"),
        F.sum(weight_col).alias("gain"),
    ]
    sites = points.groupBy(*POSITION_COLUMNS).agg(*aggregations)
    selected: list[Choice] = []
    while len(selected) < picks:
        sites = materialize(sites)
        choices = list(
            islice(
                _select_from_shortlist(sites, radius, shortlist_size),
                picks - len(selected),
            )
        )
        if not choices:
            break
        selected += choices
        sites = _mark_covered(sites, choices, radius)
    columns = {
        "pick_no": pa.array(range(1, len(selected) + 1), pa.int64()),
        key_col: pa.array([choice.key for choice in selected], pa.int64()),
        "newly_covered": pa.array([choice.points for choice in selected], pa.int64()),
        "gain": pa.array([choice.gain for choice in selected], pa.float64()),
        "cumulative_gain": pa.array(
            accumulate(choice.gain for choice in selected), pa.float64()
        ),
    }
    return points.sparkSession.createDataFrame(pa.table(columns))


def _select_from_shortlist(
    sites: DataFrame, radius: int, shortlist_size: int
) -> Iterator[Choice]:
    """Yield the next greedy choices in order, as long as no site outside the shortlist could be better."""
    # Covering a negative weight increases nearby gains, but the sum of positive weights is an upper bound.
    bounded_df = sites.withColumn("ceiling", F.greatest("gain", F.lit(0.0)))
    gains_df = sum_within_radius(bounded_df, radius, ["gain", "ceiling"]).filter(
        F.col("ceiling") > 0
    )
    candidates_df = materialize(
        gains_df.join(sites.select(*POSITION_COLUMNS, "key"), POSITION_COLUMNS)
    )
    best_candidate = candidates_df.orderBy(F.desc("gain"), "key").first()
    if best_candidate is None:
        return
    top_candidates = candidates_df.orderBy(F.desc("ceiling"), "key").take(
        shortlist_size + 1
    )
    cutoff_site = top_candidates.pop() if len(top_candidates) > shortlist_size else None
    shortlist = sorted({best_candidate, *top_candidates}, key=lambda site: site.key)
    coverage, point_counts, gains = _summarize_regions(
        sites, candidates_df, [site.key for site in shortlist], radius
    )

    for step in range(len(shortlist)):
        marginal_gains = (coverage * gains[:, None]).sum(axis=0)
        best_index = marginal_gains.argmax()
        site, gain, is_covered = (
            shortlist[best_index],
            marginal_gains[best_index].item(),
            coverage[:, best_index],
        )
        # The first choice is always the global best, because the shortlist includes the highest-gain site.
        is_global_best = (
            step == 0
            or cutoff_site is None
            or (gain, -site.key) > (cutoff_site.ceiling, -cutoff_site.key)
        )
        if gain <= 0 or not is_global_best:
            return
        yield Choice(
            site.key, site.x_m, site.y_m, point_counts[is_covered].sum().item(), gain
        )
        coverage = coverage[~is_covered]
        point_counts = point_counts[~is_covered]
        gains = gains[~is_covered]


def _summarize_regions(
    sites: DataFrame, candidates_df: DataFrame, keys: list[int], radius: int
) -> tuple[np.ndarray, ...]:
    """Return, per region, which circles around ``keys`` cover it, and its uncovered point count and weight."""
    cell_exprs = cell_coordinates(max(radius, 1))
    key_index = (F.array_position(F.lit(keys), F.col("key")) - 1).alias("place")
    shortlist_df = candidates_df.filter(F.col("key").isin(keys)).withColumns(cell_exprs)
    centres_df = replicate_to_neighbor_cells(
        shortlist_df.select(
            *CELL_COLUMNS, F.struct(key_index, *POSITION_COLUMNS).alias("centre")
        )
    )
    regions = (
        sites.filter(F.col("points") > 0)
        .withColumns(cell_exprs)
        .join(F.broadcast(centres_df), CELL_COLUMNS)
        .filter(squared_distance(F.col("centre.x_m"), F.col("centre.y_m")) <= radius**2)
        .groupBy(*POSITION_COLUMNS, "points", "gain")
        .agg(F.sort_array(F.collect_list("centre.place")).alias("circles"))
        .groupBy("circles")
        .agg(F.sum("points").alias("points"), F.sum("gain").alias("gain"))
        .toArrow()
    )
    coverage = np.zeros((regions.num_rows, len(keys)), dtype=bool)
    for row, circle_indices in zip(
        coverage, regions["circles"].to_numpy(), strict=True
    ):
        row[circle_indices] = True
    return coverage, regions["points"].to_numpy(), regions["gain"].to_numpy()


def _mark_covered(
    sites: DataFrame, choices: Sequence[Choice], radius: int
) -> DataFrame:
    """Set ``points`` and ``gain`` to zero for covered sites, which remain eligible for selection."""
    squared_distances = [
        squared_distance(F.lit(choice.x_m), F.lit(choice.y_m)) for choice in choices
    ]
    is_covered = F.array_min(F.array(*squared_distances)) <= radius**2
    return sites.withColumns(
        {
            name: F.when(is_covered, 0).otherwise(F.col(name))
            for name in ("points", "gain")
        }
    )
