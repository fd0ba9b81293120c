"""Ingestion of yearly archives into bronze validations.

Bronze is partitioned by the years in each count file's key, then by file. Record 0 of each file represents
its header. It lets a file with no data records overwrite an earlier version like any other file, and it
identifies the download that a stored file came from.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.errors import (
    raise_on_invalid_rows,
    raise_error_expr,
    reporting_rejections,
)
from stepfree.functions.dates import parse_day
from stepfree.functions.numbers import parse_number, total
from stepfree.functions.text import safe_file_name
from stepfree.operators.joins import lookup_join
from stepfree.plans.terms import COUNT
from stepfree.session import overridden
from stepfree.sources import count_files
from stepfree.sources.archives import (
    DOWNLOAD_ORDER,
    inspect_archives,
    get_latest_download_ids,
    get_manifest_urls,
)
from stepfree.sources.delimited import parse_named_columns, read_blocks
from stepfree.sources.landing import LandingZone
from stepfree.sources.tables import YEARS, Tables
from stepfree.storage.lake import Lake
from stepfree.storage.scratch import materialize
from stepfree.storage.writers import WriteReport, replace_partitions

PARTITION_COLUMNS = [YEARS, "file"]
NO_YEARS = "none"
STORED_COLUMNS = {
    "source_file": "string",
    "record_no": "bigint",
    **dict.fromkeys(count_files.COLUMNS, "string"),
    "other_fields": "map<string, string>",
    "header": "array<string>",
    "download_id": "bigint",
    "fetched_at": "timestamp_ntz",
    **dict.fromkeys(PARTITION_COLUMNS, "string"),
}
STORED_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in STORED_COLUMNS.items()
)

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def ingest_archives(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Load the count files of every archive in the manifest into bronze and return the stored records."""
    tables = Tables(spark, data_dir)
    bronze_path = Lake.at(spark, lake_dir).count_files
    load_listed_archives(tables.archive_manifest, tables.archive_downloads, bronze_path)
    output_cols = [name for name in count_files.COLUMNS if name != "code_exploitant"]
    return (
        read_count_files(spark, bronze_path)
        .filter(is_data_record())
        .select("source_file", "record_no", *output_cols)
    )


def ingest_landed_archives(
    spark: SparkSession, data_dir: str, *, bronze_dir: str
) -> DataFrame:
    """Load the archives landed by ``fetch_archives`` into bronze and return statistics for each count file.

    Archives are read in place regardless of size, following the rules of :func:`load_listed_archives`.
    The result has one row per archive and count file; ``is_stored`` marks the versions written to bronze.
    """
    archives = LandingZone(spark, data_dir).archives()
    versions = _versions_to_load(archives, archives.select("url"))
    store_count_files(archives, versions, bronze_dir, allow_surplus=False)

    keys = ["download_id", "source_file"]
    value_cols = ["record_no", "jour", COUNT]
    latest = versions.filter("is_stored").select(*keys)
    stored = lookup_join(
        read_count_files(spark, bronze_dir).select(*keys, *value_cols),
        latest,
        keys,
        "left_semi",
    )
    superseded = parse_named_columns(
        read_blocks(archives, versions.filter(~F.col("is_stored"))), ["jour", COUNT]
    )
    stats = stored.unionByName(superseded.select(*keys, *value_cols)).groupBy(*keys)
    stats = stats.agg(
        *record_count_aggregates(),
        F.count_distinct(parse_day(F.col("jour"))).alias("distinct_days"),
    )
    version_urls = versions.select(*keys, "is_stored").join(
        archives.select("download_id", "url"), "download_id"
    )
    return version_urls.join(stats, keys).select(
        "url", "source_file", "is_stored", *stats.columns[len(keys) :]
    )


def load_listed_archives(
    manifest: DataFrame, downloads: DataFrame, bronze_path: str
) -> WriteReport:
    """Write the count files from the latest download of each manifest URL, leaving other stored files unchanged.

    If several archives contain the same file, the most recently downloaded version is stored in full. The job fails
    before overwriting anything if an archive is missing or unreadable, or if a record has more fields than its
    header, even in a superseded version.
    """
    manifest_urls = get_manifest_urls(manifest)
    latest_ids = (
        get_latest_download_ids(downloads)
        .join(manifest_urls, "url")
        .select("download_id")
    )
    versions = _versions_to_load(
        lookup_join(downloads, latest_ids, ["download_id"], "left_semi"), manifest_urls
    )
    return store_count_files(downloads, versions, bronze_path, allow_surplus=False)


def store_count_files(
    downloads: DataFrame, versions: DataFrame, bronze_path: str, *, allow_surplus: bool
) -> WriteReport:
    """Extract the given versions and overwrite those marked ``is_stored`` in bronze, one per ``source_file``."""
    records = parse_named_columns(
        read_blocks(downloads, versions.withColumns(file_partitions())),
        count_files.COLUMNS,
    )
    is_invalid = F.lit(not allow_surplus) & (F.col("surplus_fields") > 0)
    message = F.format_string(
        "Record %d of %s has more fields than its header", "record_no", "source_file"
    )
    check_expr = F.when(
        is_invalid, raise_error_expr(message, "A count file is damaged")
    ).otherwise(F.col("record_no"))
    # record_no is never null. The null test forces validation of superseded versions before they are filtered out.
    valid_records = records.withColumn("record_no", check_expr).filter(
        F.col("is_stored") | F.isnull("record_no")
    )
    sorted_records = valid_records.select(*STORED_COLUMNS).sortWithinPartitions(
        *PARTITION_COLUMNS, "record_no"
    )
    with reporting_rejections():
        return replace_partitions(
            sorted_records, bronze_path, PARTITION_COLUMNS, counted=is_data_record()
        )


def record_count_aggregates() -> list[Column]:
    """Return the ``records``, ``missing_counts`` and ``total_count`` aggregate expressions for a count file."""
    count = parse_number(F.col(COUNT))
    return [
        F.count_if(is_data_record()).alias("records"),
        F.count_if(is_data_record() & count.isNull()).alias("missing_counts"),
        total(count).alias("total_count"),
    ]


def _versions_to_load(downloads: DataFrame, required_urls: DataFrame) -> DataFrame:
    """Return all count file versions in the downloads, with ``is_stored`` set on the latest version of each file.

    Raises an error if any of ``required_urls`` has no readable download.
    """
    inspected = materialize(inspect_archives(downloads))
    unreadable = required_urls.join(inspected, "url", "left").filter(
        F.isnull("members")
    )
    reason = F.coalesce("problem", F.lit("never fetched"))
    raise_on_invalid_rows(
        unreadable, F.concat_ws(" - ", "url", reason), "Listed archives can't be read"
    )
    download_order = F.struct(*DOWNLOAD_ORDER)
    latest = count_files.get_latest_file_versions(inspected).select(
        "source_file", download_order.alias("latest")
    )
    versions = lookup_join(
        count_files.get_file_versions(inspected), latest, ["source_file"]
    )
    return versions.withColumn("is_stored", download_order == F.col("latest")).drop(
        "latest"
    )


def file_partitions() -> dict[str, Column]:
    """Return the partition expressions for a ``source_file``: all years in its key and a filesystem-safe name."""
    file_key = F.col("source_file")
    years = F.array_distinct(
        F.regexp_extract_all(file_key, F.lit("(?=((?:19|20)[0-9]{2}))"), 1)
    )
    years_partition = F.when(F.size(years) > 0, F.array_join(years, "_")).otherwise(
        NO_YEARS
    )
    return {YEARS: years_partition, "file": safe_file_name(file_key)}


def read_count_files(
    spark: SparkSession, bronze_path: str, year: int | None = None
) -> DataFrame:
    """Read the stored count files, including header records. Passing ``year`` prunes other years' partitions."""
    # Cap listing parallelism: starting one task per file directory takes far longer than the listing itself.
    with overridden(
        spark, {LISTING_TASKS_SETTING: spark.sparkContext.defaultParallelism}
    ):
        records = spark.read.schema(STORED_SCHEMA).parquet(bronze_path)
    return records if year is None else records.filter(F.col(YEARS).contains(str(year)))


def is_data_record() -> Column:
    """Return a predicate that matches validation records and excludes header records."""
    return F.col("record_no") > 0
