"""Jobs that download the publisher's files to a landing zone and log them for the delivery audits."""

from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.errors import raise_on_invalid_rows
from stepfree.functions.json_values import json_text, with_records
from stepfree.operators.joins import measured
from stepfree.operators.ordering import number_rows
from stepfree.sources.archives import HTTP_OK, archive_url
from stepfree.sources.exports import ACCESSIBILITY, STOP_AREAS, filter_pages_by_dataset
from stepfree.sources.fetch import WEB_SCHEMES, land_files
from stepfree.sources.landing import ARCHIVES, LandingZone
from stepfree.sources.tables import SCHEMAS, VERSION, Tables
from stepfree.storage.lake import Lake, TablePartition
from stepfree.storage.scratch import materialize
from stepfree.storage.writers import read_or_empty, replace_slice

MANIFEST = "manifest"
PAGE_RECEIPT_COLUMNS = [
    "dataset",
    "fetched_at",
    "page_id",
    "size_bytes",
    "sha256",
    "records",
]


def fetch_archives(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    schemes: Sequence[str] = WEB_SCHEMES,
) -> DataFrame:
    """Download every archive in the manifest and return the size and checksum of each.

    Archives are written to the lake's landing zone for ``ingest_landed_archives`` to load. If two contain the
    same file, the archive for the later year takes precedence during ingestion.
    """
    manifest = Tables(spark, data_dir).archive_manifest.withColumn(
        "place", F.col("annee")
    )
    return land_archives(
        manifest, LandingZone(spark, Lake.at(spark, lake_dir).landing), schemes
    )


def land_archives(
    manifest: DataFrame,
    landing: LandingZone,
    schemes: Sequence[str] = WEB_SCHEMES,
    resolve_url: Callable[[Column], Column] = lambda url: url,
) -> DataFrame:
    """Download each distinct manifest archive as is and write its receipt. A broken link fails the job.

    Download IDs are ordered by the manifest's ``place``, then by URL, and a higher ID is treated as more recent.
    ``resolve_url`` maps a manifest URL to the address to download from.
    """
    manifest_urls = (
        manifest.groupBy(archive_url())
        .agg(F.max("place").alias("place"))
        .dropna(subset="url")
    )
    links = number_rows(manifest_urls, ["place", "url"], "download_id").drop("place")
    links = links.withColumns(
        {"fetched_at": _now(), "address": resolve_url(F.col("url"))}
    )
    replace_slice(
        land_files(links, landing.folder(ARCHIVES), schemes), landing.receipts(ARCHIVES)
    )
    return (
        landing.receipts(ARCHIVES)
        .read(landing.spark)
        .select("url", "size_bytes", "sha256")
    )


def fetch_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    stop_areas_urls: Sequence[str],
    accessibility_urls: Sequence[str],
    schemes: Sequence[str] = WEB_SCHEMES,
) -> DataFrame:
    """Download both JSON exports and return each page's size, checksum and record count.

    Each export is specified as an ordered list of page URLs. Pages are written to the landing zone at ``data_dir``
    for ``ingest_export --landed`` to load.
    """
    links = _build_page_links(
        spark, {STOP_AREAS: stop_areas_urls, ACCESSIBILITY: accessibility_urls}
    )
    return land_exports(links, LandingZone(spark, data_dir), schemes)


def land_exports(
    links: DataFrame,
    landing: LandingZone,
    schemes: Sequence[str] = WEB_SCHEMES,
    datasets: Sequence[str] = (STOP_AREAS, ACCESSIBILITY),
) -> DataFrame:
    """Download the pages (``dataset``, ``fetched_at``, ``page_id``, ``url``) as is and write a receipt for each.

    Pages are content-addressed by checksum, and receipts are overwritten only after all pages pass validation. A
    broken link or malformed page therefore fails the job without affecting previously landed exports. A dataset
    with no pages also keeps its previous export. Downloading the same page again does not create a duplicate.
    """
    results = {}
    for dataset in datasets:
        dataset_links = (
            filter_pages_by_dataset(links, dataset)
            .distinct()
            .withColumn("address", F.col("url"))
        )
        receipts = materialize(
            land_files(dataset_links, landing.folder(dataset), schemes, keep_older=True)
        )
        pages = with_records(landing.with_body(receipts, dataset))
        results[dataset] = measured(
            pages.withColumn("records", F.array_size("records").cast("bigint")).drop(
                "body"
            )
        )
    all_receipts = reduce(
        DataFrame.unionByName, (receipts.rows for receipts in results.values())
    )
    raise_on_invalid_rows(
        all_receipts.filter(F.isnull("records")),
        F.col("url"),
        "Pages aren't JSON arrays of objects",
    )
    for dataset, receipts in results.items():
        if receipts.count:
            replace_slice(receipts.rows, landing.receipts(dataset))
    return all_receipts.select(*PAGE_RECEIPT_COLUMNS)


def fetch_deliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    manifest_url: str,
    stop_areas_urls: Sequence[str],
    accessibility_urls: Sequence[str],
    lake_dir: str | None = None,
    schemes: Sequence[str] = WEB_SCHEMES,
) -> DataFrame:
    """Download the manifest, its archives and both exports, and log them in the tables under ``data_dir``.

    Run this before ``refresh_all_layers``. Each export is specified as an ordered list of page URLs. The manifest
    table is overwritten and both logs are appended to only after all downloads succeed. Download IDs follow
    manifest order, so if two archives contain the same file, the one listed last takes precedence.
    """
    tables = Tables(spark, data_dir)
    landing = LandingZone(spark, Lake.at(spark, lake_dir).landing)
    dataset_urls = {
        MANIFEST: [manifest_url],
        STOP_AREAS: stop_areas_urls,
        ACCESSIBILITY: accessibility_urls,
    }
    datasets = [name for name, urls in dataset_urls.items() if urls]
    land_exports(_build_page_links(spark, dataset_urls), landing, schemes, datasets)
    manifest = _parse_manifest(landing.pages(MANIFEST))
    land_archives(manifest, landing, schemes)

    archives = landing.with_payload(landing.receipts(ARCHIVES).read(spark), ARCHIVES)
    _append_to_log(
        archives.withColumn("http_status", F.lit(HTTP_OK)),
        tables,
        "archive_downloads",
        "download_id",
    )
    for dataset in datasets[1:]:
        _append_to_log(landing.pages(dataset), tables, "json_exports", "page_id")
    replace_slice(
        manifest.drop("place"),
        TablePartition(tables.path("archive_manifest"), VERSION, "current"),
    )
    receipts = (landing.receipts(name).read(spark) for name in [*datasets, ARCHIVES])
    return reduce(
        DataFrame.union, (df.select("url", "size_bytes", "sha256") for df in receipts)
    )


def _now() -> Column:
    return F.lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )


def _build_page_links(
    spark: SparkSession, dataset_urls: Mapping[str, Sequence[str]]
) -> DataFrame:
    pages = [
        {"dataset": dataset, "url": url}
        for dataset, urls in dataset_urls.items()
        for url in urls
    ]
    schema = pa.schema(
        {"dataset": pa.string(), "page_id": pa.int64(), "url": pa.string()}
    )
    links = pa.Table.from_pylist(
        [{"page_id": page_id, **page} for page_id, page in enumerate(pages, 1)], schema
    )
    return spark.createDataFrame(links).withColumn("fetched_at", _now())


def _parse_manifest(page: DataFrame) -> DataFrame:
    entry = F.col("entry")
    link = F.from_json(entry["reseau_ferre"]["text"], "url string, filename string")
    entries = with_records(page).select(F.posexplode("records").alias("place", "entry"))
    return entries.select(
        "place", json_text(entry["annee"]).alias("annee"), link.alias("reseau_ferre")
    )


def _append_to_log(
    new_entries: DataFrame, tables: Tables, table_name: str, id_column: str
) -> None:
    """Append entries to a log table, offsetting their IDs by the table's current maximum ID."""
    log = read_or_empty(tables.spark, tables.path(table_name), SCHEMAS[table_name])
    max_id = log.agg(F.max(id_column)).first()[0] or 0
    entries = new_entries.withColumn(id_column, F.col(id_column) + max_id)
    entries.select(*log.columns).write.parquet(tables.path(table_name), mode="append")
