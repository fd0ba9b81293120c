"""Pareto fronts over a grade and a measure, using two passes per batch of grades instead of one pass per front.

Distinct points are sorted by measure descending, then grade ascending. A point is dominated by exactly the earlier
points with an equal or lower grade, and its front is their maximum front plus one. Within a single grade, this
recurrence reduces to a running count plus a running maximum.

Each block of the sorted table depends on earlier blocks only through the maximum front up to each grade. The block's
update to that state is a small max-plus transition matrix. The first pass computes each block's matrix, the matrices
are applied in order, and the second pass assigns the fronts.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepfree.operators.joins import lookup_join
from stepfree.operators.ordering import BLOCK_COLUMN, POSITION_COLUMN, sort_into_blocks
from stepfree.storage.scratch import materialize

GRADES_PER_PASS = 32

# Acts as negative infinity: stays below every front after adding any point count.
UNREACHED = -(2**62)


def pareto_fronts(
    df: DataFrame, grade_col: str, measure_col: str, front_col: str
) -> DataFrame:
    """Add a 1-based Pareto front number. Lower grades and higher measures dominate; both must be non-null."""
    df = materialize(df)
    points = sort_into_blocks(
        df.select(grade_col, measure_col).distinct(), [F.desc(measure_col), grade_col]
    )
    points = points.withColumn(front_col, F.lit(0).cast("bigint"))
    while (
        next_grades := points.filter(F.col(front_col) == 0)
        .select(grade_col)
        .distinct()
        .orderBy(grade_col)
        .take(GRADES_PER_PASS)
    ):
        points = materialize(
            _assign_fronts(
                points, grade_col, [row[0] for row in next_grades], front_col
            )
        )
    return lookup_join(
        df, points.drop(BLOCK_COLUMN, POSITION_COLUMN), [grade_col, measure_col]
    ).select(*df.columns, front_col)


def _assign_fronts(
    points: DataFrame, grade_col: str, grades: list[int], front_col: str
) -> DataFrame:
    """Assign fronts to points in ``grades``. Lower grades must already be assigned, and all other fronts must be 0."""

    def compute_transition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Row i tracks a front carried into the block at grade i. The last row tracks fronts originating in the block.
        matrix = np.vstack(
            [np.tril(np.full((len(grades),) * 2, UNREACHED), -1), [0] * len(grades)]
        )
        block_id = None
        for batch in batches:
            block_id = batch[BLOCK_COLUMN][0].as_py()
            point_grades = batch[grade_col].to_numpy()
            _sweep_fronts(point_grades, batch[front_col].to_numpy(), grades, matrix[-1])
            for i, row in enumerate(matrix[:-1]):
                _sweep_fronts(
                    point_grades,
                    np.full(len(point_grades), UNREACHED),
                    grades[i:],
                    row[i:],
                )
        if block_id is not None:
            yield pa.record_batch({"block": [block_id], "effect": [matrix.ravel()]})

    transitions = dict(
        sorted(
            points.mapInArrow(
                compute_transition, "block bigint, effect array<bigint>"
            ).collect()
        )
    )
    states = accumulate(
        (np.reshape(matrix, (-1, len(grades))) for matrix in transitions.values()),
        lambda max_fronts, matrix: (np.append(max_fronts, 0)[:, None] + matrix).max(
            axis=0
        ),
        initial=np.zeros(len(grades), np.int64),
    )
    initial_state_by_block = dict(zip(transitions, states, strict=False))

    def assign_block_fronts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        max_fronts = None
        for batch in batches:
            max_fronts = (
                initial_state_by_block[batch[BLOCK_COLUMN][0].as_py()].copy()
                if max_fronts is None
                else max_fronts
            )
            fronts = _sweep_fronts(
                batch[grade_col].to_numpy(),
                batch[front_col].to_numpy(),
                grades,
                max_fronts,
            )
            yield batch.set_column(
                batch.schema.get_field_index(front_col), front_col, pa.array(fronts)
            )

    return points.mapInArrow(assign_block_fronts, points.schema)


def _sweep_fronts(
    point_grades: np.ndarray,
    fronts: np.ndarray,
    grades: list[int],
    max_fronts: np.ndarray,
) -> np.ndarray:
    """Return ``fronts`` with values assigned for the points in ``grades``.

    Updates ``max_fronts``, the maximum front up to each grade, in place.
    """
    running_max = np.maximum.accumulate(fronts)
    for i, grade in enumerate(grades):
        running_count = np.cumsum(point_grades == grade)
        running_max = running_count + np.maximum(
            np.maximum.accumulate(running_max - running_count), max_fronts[i]
        )
        fronts, max_fronts[i] = (
            np.where(point_grades == grade, running_max, fronts),
            running_max[-1],
        )
    return fronts
