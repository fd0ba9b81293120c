"""SCD Type 2 history of accessibility levels, which preserves renovation progress across exports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepfree.errors import raise_on_invalid_rows
from stepfree.operators.joins import lookup_join
from stepfree.plans.terms import LEVEL, area_id
from stepfree.sources import exports
from stepfree.sources.tables import Tables
from stepfree.storage.lake import Lake, TablePartition
from stepfree.storage.rewrites import rewrite_partition, read_committed_partition
from stepfree.storage.writers import append_if_absent, read_or_empty

HISTORY_SCHEMA = (
    f"area_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, {LEVEL} bigint"
)


def rating_history(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Merge new rating exports into the stored history and return the validity periods of each area's levels."""
    return update_rating_history(
        Tables(spark, data_dir).json_exports, Lake.at(spark, lake_dir)
    )


def update_rating_history(pages: DataFrame, lake: Lake) -> DataFrame:
    """Incrementally merge unprocessed pages into the history without reparsing earlier snapshots.

    A late-arriving page triggers a replay from its snapshot, which requires all pages from that snapshot onward.
    """
    spark = pages.sparkSession
    target = TablePartition(
        lake.path("silver", "history"), "dataset", exports.ACCESSIBILITY
    )
    merge_log = lake.metadata("merged_rating_pages")
    pages = exports.filter_pages_by_dataset(pages, exports.ACCESSIBILITY)
    input_pages = pages.select("page_id", "fetched_at").distinct()
    processed = read_or_empty(spark, merge_log, input_pages.schema)
    history = read_committed_partition(spark, target, HISTORY_SCHEMA)

    replay_from = (
        input_pages.join(processed, "page_id", "left_anti")
        .agg(F.min("fetched_at").cast("string"))
        .first()[0]
    )
    if replay_from is None:
        return history
    needs_replay = F.col("fetched_at") >= F.lit(replay_from).cast("timestamp_ntz")
    missing = processed.filter(needs_replay).join(input_pages, "page_id", "left_anti")
    raise_on_invalid_rows(
        missing,
        F.col("page_id"),
        f"Replaying from the late snapshot of {replay_from} needs these pages again",
    )
    rewrite_partition(merge_snapshots(history, pages.filter(needs_replay)), target)
    append_if_absent(input_pages, merge_log, "page_id")
    return read_committed_partition(spark, target, HISTORY_SCHEMA)


def merge_snapshots(history: DataFrame, pages: DataFrame) -> DataFrame:
    """Keep the history before the first snapshot in ``pages`` and rebuild the rest from those snapshots.

    An area's level in a snapshot is the minimum across its records. A period ends at the first snapshot in which
    the area is missing or has a different level; ``valid_to`` is null for current periods.
    """
    timeline = exports.build_snapshot_timeline(pages)
    cutoff = timeline.agg(F.min("fetched_at")).scalar()
    prior_periods = history.filter(F.col("valid_from") < cutoff).withColumn(
        "valid_to", F.least("valid_to", cutoff)
    )
    levels = (
        exports.parse_typed_records(pages, exports.ACCESSIBILITY)
        .groupBy("fetched_at", area_id().alias("area_id"))
        .agg(F.min(LEVEL).alias(LEVEL))
        .dropna(subset="area_id")
    )
    new_periods = lookup_join(levels, timeline, ["fetched_at"]).select(
        "area_id",
        F.col("fetched_at").alias("valid_from"),
        F.col("next_at").alias("valid_to"),
        LEVEL,
    )
    return _merge_adjacent_periods(prior_periods.unionByName(new_periods))


def _merge_adjacent_periods(periods: DataFrame) -> DataFrame:
    # An area has at most one row per snapshot, so window partitions stay small.
    area_window = Window.partitionBy("area_id").orderBy("valid_from")
    is_contiguous = F.lag("valid_to").over(area_window).eqNullSafe(F.col("valid_from"))
    is_same_level = F.lag(LEVEL).over(area_window).eqNullSafe(F.col(LEVEL))
    return (
        periods.withColumn("opens", ~(is_contiguous & is_same_level))
        .withColumn("run", F.count_if("opens").over(area_window))
        .groupBy("area_id", "run", LEVEL)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
        )
        .select(*periods.columns)
    )
