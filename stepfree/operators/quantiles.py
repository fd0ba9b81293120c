"""Exact quartiles from a distributed frequency table.

Spark's ``percentile`` collects all distinct values of a group in one task. Here the values stay sorted
across range partitions, and only the two values on either side of each quartile are selected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepfree.operators.joins import lookup_join
from stepfree.operators.ordering import running_total
from stepfree.operators.profiling import key_frequencies
from stepfree.storage.scratch import materialize

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# Tukey's fences: outliers are more than this many interquartile ranges below Q1 or above Q3.
IQR_MULTIPLIER = 1.5

# Maximum group size to process in a single task with a window function.
MAX_WINDOW_ROWS = 20_000


def cumulative_frequencies(
    df: DataFrame, column: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and non-null ``value``, with its ``frequency``.

    ``at_or_below`` is the cumulative frequency within the group, and ``value_count`` is the group total.
    """
    frequencies = df.groupBy(*group_cols, F.col(column).alias("value")).agg(
        F.count(column).alias("frequency")
    )
    non_null = frequencies.filter(F.col("frequency") > 0)
    return running_total(
        non_null,
        "frequency",
        ["value"],
        running="at_or_below",
        overall="value_count",
        within=group_cols,
    )


def quartiles(frequencies: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``q1`` to ``q3``, ``fence_low`` and ``fence_high`` per group from :func:`cumulative_frequencies`."""
    quartiles_df = frequencies.groupBy(*group_cols).agg(
        *(quantile(probability).alias(name) for name, probability in QUARTILES.items())
    )
    return quartiles_df.withColumns(_fences(F.col("q1"), F.col("q3")))


def with_fences(
    df: DataFrame,
    column: str,
    group_cols: Sequence[str],
    window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add each group's outlier bounds, ``fence_low`` and ``fence_high``. Null keys are grouped together.

    Group sizes are computed first. Groups of up to ``window_rows`` rows use a window with a single shuffle; only
    larger groups use the more expensive frequency table.
    """
    q1_q3 = F.percentile(column, [QUARTILES["q1"], QUARTILES["q3"]]).over(
        Window.partitionBy(*group_cols)
    )

    def add_window_fences(input_df: DataFrame) -> DataFrame:
        return (
            input_df.withColumn("_box", q1_q3)
            .withColumns(_fences(F.col("_box")[0], F.col("_box")[1]))
            .drop("_box")
        )

    group_sizes = key_frequencies(df, group_cols).withColumnRenamed(
        "row_count", "_size"
    )
    large_groups = materialize(group_sizes.filter(F.col("_size") > window_rows))
    if large_groups.isEmpty():
        return add_window_fences(df)
    with_group_size = lookup_join(
        df, large_groups, group_cols, "left", nulls_match=True
    )
    small_group_rows = with_group_size.filter(F.isnull("_size"))
    large_group_rows = with_group_size.filter(F.isnotnull("_size"))
    fences = quartiles(
        cumulative_frequencies(large_group_rows, column, group_cols), group_cols
    ).drop(*QUARTILES)
    return (
        add_window_fences(small_group_rows)
        .unionByName(
            lookup_join(large_group_rows, fences, group_cols, "left", nulls_match=True)
        )
        .drop("_size")
    )


def quantile(probability: float) -> Column:
    """Return an aggregate over :func:`cumulative_frequencies` that interpolates at index (n - 1) * probability."""
    position = (F.col("value_count") - 1) * probability
    lower = F.min(F.when(F.col("at_or_below") > F.floor(position), F.col("value")))
    upper = F.min(F.when(F.col("at_or_below") > F.ceil(position), F.col("value")))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def _fences(q1: Column, q3: Column) -> dict[str, Column]:
    margin = (q3 - q1) * IQR_MULTIPLIER
    return {"fence_low": q1 - margin, "fence_high": q3 + margin}
