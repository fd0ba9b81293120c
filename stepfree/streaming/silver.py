"""Incremental loading of the validations stream into the silver layer."""

from pyspark.sql import DataFrame, SparkSession

from stepfree.defaults import YEAR
from stepfree.operators.sizing import limit_task_size
from stepfree.plans.layers.silver import materialize_area_lookup, enrich_validations
from stepfree.plans.terms import (
    CATEGORY,
    COUNT,
    LEVEL,
    STATION,
    filter_by_file_year,
    join_area_ratings,
)
from stepfree.sources.tables import Tables
from stepfree.storage.lake import Lake, TablePartition
from stepfree.storage.writers import create_empty_df, read_or_empty, replace_slice
from stepfree.streaming.runner import process_available_batches


def stream_silver(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    year: int = YEAR,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Clean and enrich the validations that have arrived since the last run, and append them to silver."""
    tables = Tables(spark, data_dir)
    rated_areas = join_area_ratings(tables.stop_areas, tables.accessibility)
    with limit_task_size(tables.validations):
        silver_df = append_silver(
            tables.stream("validations", files_per_batch),
            rated_areas,
            Lake.at(spark, lake_dir),
            year,
        )
    return silver_df.select(
        "validation_ord",
        "area_ord",
        "rating_ord",
        "jour",
        STATION,
        CATEGORY,
        COUNT,
        "zdaid",
        LEVEL,
    )


def append_silver(
    validations: DataFrame, rated_areas: DataFrame, lake: Lake, year: int
) -> DataFrame:
    """Append the stream's rows for ``year`` exactly once, and return the stored table with all its columns.

    Unlike the batch job, this skips malformed station IDs so that one bad row doesn't block the stream. Each
    micro-batch overwrites its own partition and is joined as a static DataFrame, so only its hot keys are salted.
    """
    spark = validations.sparkSession
    area_lookup = materialize_area_lookup(rated_areas)
    stream_df = filter_by_file_year(validations, year)
    table_path = lake.path("silver", f"streamed_validations_{year}")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        replace_slice(
            enrich_validations(batch_df, area_lookup),
            TablePartition(table_path, "batch", batch_id),
        )

    process_available_batches(stream_df, write_batch, lake, f"silver_{year}")
    return read_or_empty(
        spark,
        table_path,
        enrich_validations(
            create_empty_df(spark, stream_df.schema), area_lookup
        ).schema,
    )
