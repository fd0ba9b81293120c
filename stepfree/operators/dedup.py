"""Select rows per key by an explicit ordering, so results never depend on physical row order."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepfree.operators.joins import lookup_join


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Return ``columns`` from the first row of each key, ordered by ``order_by``. Null keys are grouped together.

    Uses an aggregate instead of a window, so partial aggregation reduces a hot key to one row per task
    before the shuffle. ``order_by`` must be unique within each key.
    """
    return _extreme_per_key(df, keys, order_by, columns, F.min_by)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Like :func:`first_per_key`, but return the last row of each key."""
    return _extreme_per_key(df, keys, order_by, columns, F.max_by)


def nulls_last(column: str) -> list[Column]:
    """Return sort expressions for :func:`first_per_key` that order a column's nulls last."""
    return [F.isnull(column), F.col(column)]


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, ranked from 1. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn(rank_col, row_number)
        .filter(F.col(rank_col) <= limit)
        .withColumn(rank_col, F.col(rank_col).cast("bigint"))
    )


def find_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, plus rare hash collisions. Only hashes are shuffled to detect them."""
    hashed = df.withColumn("_hash", F.xxhash64(*keys))
    duplicate_hashes = (
        hashed.groupBy("_hash").count().filter(F.col("count") > 1).select("_hash")
    )
    return lookup_join(hashed, duplicate_hashes, ["_hash"], "left_semi").drop("_hash")


def _extreme_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    grouped = df.groupBy(*keys)
    if len(order_by) == 1:
        # Avoiding structs lets numeric columns use hash aggregation instead of sort aggregation.
        return grouped.agg(
            *(agg_func(name, order_by[0]).alias(name) for name in columns)
        )
    return grouped.agg(
        agg_func(F.struct(*columns), F.struct(*order_by)).alias("_row")
    ).select(*keys, "_row.*")
