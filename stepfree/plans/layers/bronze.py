"""Bronze layer: three tables built from ingested deliveries, with arrival order encoded in ``row_ord``."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.errors import BadInputError
from stepfree.operators.joins import materialize_and_coalesce, lookup_join
from stepfree.operators.ordering import number_rows
from stepfree.operators.sizing import limit_task_size
from stepfree.plans.ingest.archives import (
    NO_YEARS,
    file_partitions,
    is_data_record,
    load_listed_archives,
    read_count_files,
)
from stepfree.plans.ingest.exports import load_snapshot
from stepfree.plans.terms import STATION, is_malformed_station, parse_station_id
from stepfree.sources import count_files, exports
from stepfree.sources.tables import BRONZE_TABLES, VERSION, YEARS, Tables
from stepfree.storage import files
from stepfree.storage.lake import Lake, TablePartition
from stepfree.storage.scratch import new_scratch_path
from stepfree.storage.writers import replace_slice, replace_named_partitions

# For validations, row_ord = file_no * RECORDS_PER_FILE + record_no.
RECORDS_PER_FILE = 2**36


def build_bronze_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    tables_dir: str | None = None,
) -> DataFrame:
    """Ingest the deliveries and write the three bronze tables used by the audits and reports.

    Returns the validations for all years, stored partitioned by year. Legacy files use a different station ID column.
    ``tables_dir`` can then be passed to any other job as its ``data_dir``, and a rerun overwrites its tables.
    """
    deliveries = Tables(spark, data_dir)
    lake = Lake.at(spark, lake_dir)
    load_listed_archives(
        deliveries.archive_manifest, deliveries.archive_downloads, lake.count_files
    )
    for dataset in exports.FIELDS:
        load_snapshot(deliveries.json_exports, dataset, lake.export(dataset))
    target = Tables(spark, tables_dir or new_scratch_path(spark, "tables"))
    write_bronze_tables(lake, target)
    return target.validations.drop(YEARS)


def read_bronze_validations(
    spark: SparkSession, lake: Lake, year: int | None = None, *, older_ids: bool = False
) -> DataFrame:
    """Read ingested validations for one year or all years, with ``row_ord`` ordered by file key, then record number.

    If ``older_ids`` is true, files without an ``ID_ZDC`` column fall back to ``ID_REFA_LDA`` for station IDs.
    """
    raw_records = read_count_files(spark, lake.count_files, year)
    use_legacy_id = F.lit(older_ids) & (
        F.array_position("header", STATION.upper()) == 0
    )
    headers = raw_records.filter(~is_data_record()).select(
        "source_file", use_legacy_id.alias("is_older")
    )
    with limit_task_size(raw_records):
        # Materialize first: a sort reads its input twice, which would scan every file again.
        numbered_files = number_rows(
            materialize_and_coalesce(headers), ["source_file"], "file_no"
        )
    records = lookup_join(
        raw_records.filter(is_data_record()), numbered_files, ["source_file"]
    )
    station = F.when(F.col("is_older"), F.col("id_refa_lda")).otherwise(F.col(STATION))
    return records.withColumn(STATION, station).select(
        (F.col("file_no") * RECORDS_PER_FILE + F.col("record_no")).alias("row_ord"),
        "source_file",
        F.col("fetched_at").alias("loaded_at"),
        *count_files.COLUMNS,
        "other_fields",
    )


def bronze_export(spark: SparkSession, lake: Lake, dataset: str) -> DataFrame:
    """Read the ingested stop areas or ratings, with ``row_ord`` ordered by page, then record."""
    records = (
        lake.export(dataset)
        .read(spark)
        .select(*exports.RECORD_ORDER, *exports.FIELDS[dataset])
    )
    return number_rows(records, exports.RECORD_ORDER, "row_ord").select(
        "row_ord", *exports.FIELDS[dataset]
    )


def write_bronze_tables(lake: Lake, target: Tables) -> None:
    """Write the ingested bronze data as input tables. Each table is replaced only after its write completes."""
    spark = target.spark
    path = target.path("validations")
    for name in BRONZE_TABLES:
        _require_replaceable(spark, target.path(name))
    validations = read_bronze_validations(spark, lake, older_ids=True)
    # Station IDs are stored as doubles, so use infinity as a sentinel that still reads as malformed.
    station = F.when(is_malformed_station(validations, STATION), math.inf).otherwise(
        parse_station_id(validations, STATION)
    )
    output = validations.withColumns(
        {STATION: station, YEARS: file_partitions()[YEARS]}
    )
    year_dirs = (
        d
        for table in (lake.count_files, path)
        for d in files.glob_paths(spark, f"{table}/{YEARS}=*")
    )
    # Each task writes one file per year, so pack many small count files into each task.
    with limit_task_size(output):
        replace_named_partitions(
            output,
            path,
            YEARS,
            sorted({d.rpartition("=")[2] for d in year_dirs} or [NO_YEARS]),
        )
    for dataset in exports.FIELDS:
        replace_slice(
            bronze_export(spark, lake, dataset),
            TablePartition(target.path(dataset), VERSION, "current"),
        )


def _require_replaceable(spark: SparkSession, table_path: str) -> None:
    is_file = files.exists(spark, table_path) and not files.is_folder(spark, table_path)
    if is_file or files.glob_paths(spark, f"{table_path}/*.parquet"):
        raise BadInputError(
            f"{table_path} was not written by this job, so it is not replaced"
        )
