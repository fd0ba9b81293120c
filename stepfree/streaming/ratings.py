"""Incremental updates of each stop area's latest rating, from export pages that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.operators.dedup import first_per_key, nulls_last
from stepfree.plans.terms import LEVEL, LEVEL_NAME, area_id
from stepfree.sources import exports
from stepfree.sources.tables import Tables
from stepfree.storage.keyed import KeyedTable
from stepfree.storage.lake import Lake
from stepfree.storage.writers import append_if_absent
from stepfree.streaming.runner import process_available_batches

RATING_SCHEMA = f"""
    area_id string, fetched_at timestamp_ntz, {LEVEL} bigint, {LEVEL_NAME} string, page_id bigint, record_no bigint
"""


def stream_current_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each stop area's latest rating with the pages that have arrived since the last run."""
    lake = Lake.at(spark, lake_dir)
    pages = exports.filter_pages_by_dataset(
        Tables(spark, data_dir).stream("json_exports", files_per_batch),
        exports.ACCESSIBILITY,
    )
    process_available_batches(
        pages,
        lambda batch_df, _: upsert_rating_pages(batch_df, lake),
        lake,
        "current_ratings",
    )
    return current_ratings(lake).read(spark).drop(*exports.RECORD_ORDER)


def upsert_rating_pages(pages: DataFrame, lake: Lake) -> None:
    """Upsert the pages' ratings and quarantine malformed pages. Ratings missing from a snapshot are not deleted."""
    append_if_absent(
        exports.find_malformed_pages(pages), lake.quarantine("pages"), "page_id"
    )
    records = exports.parse_typed_records(pages, exports.ACCESSIBILITY).withColumn(
        "area_id", area_id()
    )
    current_ratings(lake).upsert(records.dropna(subset="area_id"))


def current_ratings(lake: Lake) -> KeyedTable:
    """Return the silver table of current ratings, keyed by stop area."""
    return KeyedTable(
        lake.path("silver", "current_ratings"),
        RATING_SCHEMA,
        ["area_id"],
        _latest_rating_per_area,
    )


def _latest_rating_per_area(records: DataFrame) -> DataFrame:
    """Return each area's rating from its latest snapshot, breaking ties by lowest level, then record order."""
    snapshot_age = F.lit("1970-01-01").cast("timestamp_ntz") - F.col("fetched_at")
    value_columns = ["fetched_at", LEVEL, LEVEL_NAME, *exports.RECORD_ORDER]
    return first_per_key(
        records,
        ["area_id"],
        [snapshot_age, *nulls_last(LEVEL), *exports.RECORD_ORDER],
        value_columns,
    )
