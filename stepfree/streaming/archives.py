"""Incremental ingestion of new and corrected archives into the bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.plans.ingest.archives import (
    PARTITION_COLUMNS,
    STORED_SCHEMA,
    file_partitions,
    is_data_record,
    record_count_aggregates,
    store_count_files,
)
from stepfree.sources.archives import DOWNLOAD_ORDER, inspect_archives
from stepfree.sources.count_files import get_latest_file_versions
from stepfree.sources.tables import YEARS, Tables, with_row_location
from stepfree.storage.lake import Lake
from stepfree.storage.scratch import materialize
from stepfree.storage.writers import append_if_absent, read_or_empty
from stepfree.streaming.runner import process_available_batches


def ingest_archives_incrementally(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    files_per_batch: int | None = None
) -> DataFrame:
    """Ingest the downloads that have arrived since the last run, and return a summary of each stored file."""
    lake = Lake.at(spark, lake_dir)
    downloads = with_row_location(
        Tables(spark, data_dir).stream("archive_downloads", files_per_batch)
    )
    process_available_batches(
        downloads, lambda batch_df, _: apply_downloads(batch_df, lake), lake, "archives"
    )
    return summarize_files(read_or_empty(spark, lake.count_files, STORED_SCHEMA))


def apply_downloads(downloads: DataFrame, lake: Lake) -> None:
    """Write each count file in full if it is new or newer than the stored one; quarantine unreadable downloads."""
    inspected_df = materialize(inspect_archives(downloads))
    append_if_absent(
        inspected_df.dropna(subset="problem").drop("members"),
        lake.quarantine("downloads"),
        "download_id",
    )

    stored_df = read_or_empty(downloads.sparkSession, lake.count_files, STORED_SCHEMA)
    newer_versions = _filter_newer_versions(
        get_latest_file_versions(inspected_df), stored_df
    ).withColumn("is_stored", F.lit(True))
    store_count_files(downloads, newer_versions, lake.count_files, allow_surplus=True)


def _filter_newer_versions(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return incoming file versions that are missing from bronze or newer. Other years' partitions are pruned."""
    candidates_df = incoming_df.withColumns(file_partitions())
    year_filter = F.col(YEARS).isin(candidates_df.agg(F.collect_set(YEARS)).first()[0])
    headers = stored_df.filter(year_filter & ~is_data_record()).select(
        *PARTITION_COLUMNS, F.struct(*DOWNLOAD_ORDER).alias("held")
    )
    joined_df = candidates_df.join(headers, PARTITION_COLUMNS, "left")
    return joined_df.filter(
        F.isnull("held") | (F.struct(*DOWNLOAD_ORDER) > F.col("held"))
    ).select(*incoming_df.columns)


def summarize_files(stored_df: DataFrame) -> DataFrame:
    """Return one summary row per stored count file with its download ID, including files with no records."""
    return stored_df.groupBy("source_file", "download_id").agg(
        *record_count_aggregates()
    )
