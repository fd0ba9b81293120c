"""Ingestion of the latest JSON export snapshot into a bronze table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.errors import BadInputError, raise_on_invalid_rows, reporting_rejections
from stepfree.sources import exports
from stepfree.sources.landing import LandingZone
from stepfree.sources.tables import Tables
from stepfree.storage.lake import Lake, TablePartition
from stepfree.storage.writers import WriteReport, replace_slice


def ingest_stop_areas(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the bronze stop areas with the latest export and return the stored records."""
    return ingest_export(spark, data_dir, dataset=exports.STOP_AREAS, lake_dir=lake_dir)


def ingest_accessibility(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the bronze accessibility ratings with the latest export and return the stored records."""
    return ingest_export(
        spark, data_dir, dataset=exports.ACCESSIBILITY, lake_dir=lake_dir
    )


def ingest_export(
    spark: SparkSession,
    data_dir: str,
    *,
    dataset: str,
    lake_dir: str | None = None,
    landed: bool = False,
) -> DataFrame:
    """Overwrite the bronze table for ``dataset`` with its latest export and return the stored records.

    If ``landed`` is true, ``data_dir`` is the landing zone written by ``fetch_exports``, not a directory of tables.
    """
    if dataset not in exports.FIELDS:
        raise BadInputError(
            f"Unknown dataset {dataset!r}; the datasets are {', '.join(exports.FIELDS)}"
        )
    target = Lake.at(spark, lake_dir).export(dataset)
    pages = (
        LandingZone(spark, data_dir).pages(dataset)
        if landed
        else Tables(spark, data_dir).json_exports
    )
    load_snapshot(pages, dataset, target)
    return target.read(spark).select(*exports.RECORD_ORDER, *exports.FIELDS[dataset])


def load_snapshot(
    pages: DataFrame, dataset: str, target: TablePartition
) -> WriteReport:
    """Write all records and fields of a dataset's latest snapshot without cleaning them.

    A malformed page fails the job and preserves the existing table, to avoid silent data loss. The table is
    also preserved if there is no snapshot, but a snapshot of empty arrays truncates it.
    """
    snapshot = exports.get_latest_snapshot(pages, dataset)
    if target.exists(pages.sparkSession) and snapshot.isEmpty():
        return WriteReport(target.path, rows=0, columns=0)
    try:
        with reporting_rejections():
            return replace_slice(
                exports.parse_typed_records(snapshot, dataset, strict=True), target
            )
    except BadInputError:
        # Reparse the pages only after a failed load, to report which ones are malformed.
        message = f"Pages of {dataset} aren't JSON arrays of objects"
        raise_on_invalid_rows(
            exports.find_malformed_pages(snapshot), F.col("page_id"), message
        )
        raise
