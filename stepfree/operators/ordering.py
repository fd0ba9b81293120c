"""Global row numbers and running totals, without moving the whole table into a single partition.

The table is sorted into range partitions, called blocks here. Each block is processed independently, then
offset by the total of the preceding blocks, which is computed from per-block aggregates.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepfree.operators.joins import lookup_join, null_safe_join
from stepfree.storage.scratch import materialize

BLOCK_COLUMN = "_block"
POSITION_COLUMN = "_place"

# The low 33 bits of a monotonically increasing id hold the row index within its partition.
POSITION_MASK = 2**33 - 1


def sort_into_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort ``df`` and add each row's block id and position within the block, both zero-based.

    The result is materialized because Spark resamples the range partition boundaries on every sort.
    """
    position_columns = {
        BLOCK_COLUMN: F.spark_partition_id(),
        POSITION_COLUMN: F.monotonically_increasing_id().bitwiseAND(POSITION_MASK),
    }
    return materialize(df.orderBy(*order_by).withColumns(position_columns))


def summarize_blocks(blocks: DataFrame, agg_expr: Column, empty: object) -> list:
    """Collect one aggregate value per block, in block order, using ``empty`` for blocks with no rows."""
    values_by_block = dict(blocks.groupBy(BLOCK_COLUMN).agg(agg_expr).collect())
    return [
        values_by_block.get(block_id, empty)
        for block_id in range(max(values_by_block, default=0) + 1)
    ]


def lookup_block_value(values: Sequence[float]) -> Column:
    """Return a column that indexes ``values`` by each row's block id."""
    return F.get(F.lit(list(values)), F.col(BLOCK_COLUMN))


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add row numbers 1..N as column ``name``, sorted by ``order_by``, which must have no ties."""
    blocks = sort_into_blocks(df, order_by)
    row_counts = (
        summarize_blocks(blocks, F.count("*"), 0)
        if blocks.rdd.getNumPartitions() > 1
        else []
    )
    first_row_numbers = list(accumulate(row_counts, initial=1))
    return blocks.withColumn(
        name, lookup_block_value(first_row_numbers) + F.col(POSITION_COLUMN)
    ).drop(BLOCK_COLUMN, POSITION_COLUMN)


def number_rows_within(
    df: DataFrame, within: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Number the rows of each group from 1, for groups too large for a window function."""
    numbered_df = number_rows(df, [*within, *order_by], name)
    group_starts_df = numbered_df.groupBy(*within).agg(F.min(name).alias("_start"))
    joined_df = lookup_join(numbered_df, group_starts_df, within, nulls_match=True)
    return joined_df.withColumn(name, F.col(name) - F.col("_start") + 1).drop("_start")


def running_total(
    df: DataFrame,
    value: str,
    order_by: Sequence[Column | str],
    *,
    running: str,
    overall: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of ``value`` as column ``running`` and its grand total as column ``overall``.

    With ``within``, both sums are computed per group; a large group can span several blocks. ``value`` must
    not be null, and ``order_by`` must have no ties within a group.
    """
    blocks = sort_into_blocks(df, [*within, *order_by])
    block_window = (
        Window.partitionBy(BLOCK_COLUMN, *within)
        .orderBy(POSITION_COLUMN)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_df = blocks.withColumn(running, F.sum(value).over(block_window))
    if within:
        cumulative_df = null_safe_join(
            cumulative_df,
            _compute_group_offsets(blocks, value, within, overall),
            [BLOCK_COLUMN, *within],
        )
    else:
        offsets = list(accumulate(summarize_blocks(blocks, F.sum(value), 0), initial=0))
        cumulative_df = cumulative_df.withColumns(
            {"_carried": lookup_block_value(offsets), overall: F.lit(offsets[-1])}
        )
    sum_type = cumulative_df.schema[running].dataType
    total_columns = {
        running: F.col("_carried") + F.col(running),
        overall: F.col(overall).cast(sum_type),
    }
    return cumulative_df.withColumns(total_columns).select(
        *df.columns, running, overall
    )


def _compute_group_offsets(
    blocks: DataFrame, value: str, within: Sequence[str], overall: str
) -> DataFrame:
    subtotals_df = blocks.groupBy(BLOCK_COLUMN, *within).agg(
        F.sum(value).alias("_subtotal")
    )
    group_window = Window.partitionBy(*within).orderBy(BLOCK_COLUMN)
    preceding_total = F.sum("_subtotal").over(
        group_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_total = F.sum("_subtotal").over(
        group_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return subtotals_df.select(
        BLOCK_COLUMN,
        *within,
        F.coalesce(preceding_total, F.lit(0)).alias("_carried"),
        group_total.alias(overall),
    )
