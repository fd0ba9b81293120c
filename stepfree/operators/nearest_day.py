"""An as-of join that matches the nearest date in either direction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepfree.operators.joins import lookup_join


def join_nearest_day(
    left: DataFrame, right: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Join each left row to the right row with the same key and nearest date, adding ``days_apart``.

    There is no maximum gap. Ties go to the earlier date, and null keys or dates never match. ``right`` must be
    unique per key and date. The window runs over each side's distinct dates, so its partition size is bounded by
    the date range regardless of how many rows a key has.
    """
    join_keys = [*keys, date_col]
    value_cols = [name for name in right.columns if name not in join_keys]
    candidates = right.select(
        *join_keys, F.struct(date_col, *value_cols).alias("_offer")
    )
    events = candidates.unionByName(
        left.select(*join_keys).distinct(), allowMissingColumns=True
    ).dropna(subset=join_keys)

    window = Window.partitionBy(*keys).orderBy(date_col)
    neighbors = {
        "_before": F.expr("lag(_offer) IGNORE NULLS").over(window),
        "_after": F.expr("lead(_offer) IGNORE NULLS").over(window),
    }
    before = F.col("_before")
    after = F.col("_after")
    nearest = F.col("_nearest")
    is_after_nearer = F.datediff(after[date_col], date_col) < F.datediff(
        date_col, before[date_col]
    )
    days_apart = (
        F.abs(F.datediff(date_col, nearest[date_col]))
        .cast("bigint")
        .alias("days_apart")
    )
    matches = (
        events.withColumns(neighbors)
        .filter(F.isnull("_offer"))
        .withColumn(
            "_nearest",
            F.when(is_after_nearer, after).otherwise(F.coalesce(before, after)),
        )
        .select(
            *join_keys, *(nearest[name].alias(name) for name in value_cols), days_apart
        )
    )
    return lookup_join(left, matches, join_keys, "left")
