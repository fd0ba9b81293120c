"""Audits of archive links, archive members and changes between count file versions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepfree.functions.numbers import parse_number, total
from stepfree.functions.text import first_matching_label
from stepfree.operators.dedup import last_per_key
from stepfree.plans.terms import CATEGORY, COUNT, STATION, STOP
from stepfree.sources import count_files
from stepfree.sources.archives import (
    DOWNLOAD_ORDER,
    explode_archive_members,
    archive_url,
    inspect_archives,
)
from stepfree.sources.delimited import (
    parse_named_columns,
    read_blocks,
    split_records,
    replace_null_token,
)
from stepfree.sources.tables import Tables

# Fields used to compare two versions of a record. The manually entered label is excluded.
COMPARED_FIELDS = ["jour", *STOP, STATION, CATEGORY, COUNT]

TYPES_BY_WIDTH = ["bigint", "double", "string"]

# Matches integers that are guaranteed to fit in a bigint.
INTEGER_PATTERN = r"^ *+[+-]?[0-9]{1,18} *+\z"


def manifest_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the manifest with the download log to find missing, broken and unlisted archives."""
    tables = Tables(spark, data_dir)
    return reconcile_links(tables.archive_manifest, tables.archive_downloads)


def reconcile_links(manifest: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return one row per URL in either input, plus one null-URL row for manifest entries without a link."""
    listing_counts = manifest.groupBy(archive_url()).agg(F.count("*").alias("listings"))
    is_unreadable = F.isnotnull("problem")
    download_order = F.struct(*DOWNLOAD_ORDER)
    download_stats = (
        inspect_archives(downloads)
        .groupBy("url")
        .agg(
            F.count("*").alias("downloads"),
            F.count_if(is_unreadable).alias("unreadable"),
            F.max_by("download_id", download_order).alias("latest_download_id"),
            F.max_by(is_unreadable, download_order).alias("is_broken"),
        )
    )
    status_conditions = {
        "no_link": F.isnull("url"),
        "unlisted": F.col("listings") == 0,
        "never_fetched": F.col("downloads") == 0,
        "broken": F.col("is_broken"),
    }
    links = listing_counts.join(download_stats, "url", "full").fillna(
        0, ["listings", "downloads", "unreadable"]
    )
    return links.withColumn(
        "link_status", first_matching_label(status_conditions, "ok")
    ).drop("is_broken")


def archive_member_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of every readable archive and flag count data that the file name filter skips."""
    return list_members(Tables(spark, data_dir).archive_downloads)


def list_members(downloads: DataFrame) -> DataFrame:
    """Return one row per download and file. A ``near_miss`` is named like a count file but would not be ingested."""
    name = F.col("member_name")
    members = explode_archive_members(inspect_archives(downloads)).filter(
        ~name.endswith("/")
    )
    deduplicated = last_per_key(
        members,
        ["download_id", "member_name"],
        ["member_no"],
        ["size_bytes", "encoding"],
    )
    stem = count_files.NAME_TOKEN.removesuffix(count_files.DELIVERED_SUFFIX)
    kind_conditions = {
        "count_file": name.contains(count_files.NAME_TOKEN),
        "near_miss": name.rlike(f"(?i){stem}"),
    }
    return deduplicated.withColumns(
        {
            "member_kind": first_matching_label(kind_conditions, "other"),
            "source_file": count_files.source_file(name),
        }
    )


def count_file_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered count file to show type drift between deliveries."""
    return infer_column_types(Tables(spark, data_dir).archive_downloads)


def infer_column_types(downloads: DataFrame) -> DataFrame:
    """Return the type that per-file schema inference would assign to each column.

    Integer columns containing nulls are inferred as ``double``, which is why station IDs are stored as doubles.
    """
    records = split_records(
        read_blocks(
            downloads, count_files.get_file_versions(inspect_archives(downloads))
        )
    )
    group_keys = ["download_id", "member_no", "place"]
    field = F.get("fields", "place")
    value = F.col("value")
    is_data = F.col("record_no") > 0
    # Only header rows carry names, so data cells are grouped by just three numeric keys.
    header_names = F.when(~is_data, F.struct("source_file", field.alias("column_name")))
    type_index = F.when(value.rlike(INTEGER_PATTERN), 0).when(
        value.isNull() | parse_number(value).isNotNull(), 1
    )
    stats = (
        records.withColumn("place", F.explode(F.sequence(F.lit(0), F.col("width") - 1)))
        .withColumns({"value": replace_null_token(field), "names": header_names})
        .groupBy(*group_keys, "names")
        .agg(
            F.count_if(is_data).alias("records"),
            F.count_if(is_data & value.isNull()).alias("null_values"),
            F.max(F.when(is_data, type_index.otherwise(2))).alias("type_no"),
        )
    )
    columns = stats.groupBy(*group_keys).agg(
        *(F.max(name).alias(name) for name in stats.columns[len(group_keys) :])
    )
    return columns.select(
        "download_id",
        "names.source_file",
        (F.col("place").cast("bigint") + 1).alias("column_no"),
        "names.column_name",
        "records",
        "null_values",
        F.coalesce(F.get(F.lit(TYPES_BY_WIDTH), "type_no"), F.lit("string")).alias(
            "inferred_type"
        ),
    )


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the changes in each redelivery of a count file."""
    return compare_versions(Tables(spark, data_dir).archive_downloads)


def compare_versions(downloads: DataFrame) -> DataFrame:
    """Compare each count file version with the previous one, treating both as multisets of records.

    Each version is extracted once and used in up to two comparisons. Files delivered only once
    are not parsed.
    """
    file_window = Window.partitionBy("source_file").orderBy(*DOWNLOAD_ORDER)
    versions = count_files.get_file_versions(inspect_archives(downloads)).withColumns(
        {
            "earlier_id": F.lag("download_id").over(file_window),
            "later_id": F.lead("download_id").over(file_window),
        }
    )
    redelivered = versions.dropna(how="all", subset=["earlier_id", "later_id"])
    records = parse_named_columns(read_blocks(downloads, redelivered), COMPARED_FIELDS)

    # Keep header rows with zero weight so that a comparison of two header-only files still appears in the result.
    weight = (F.col("record_no") > 0).cast("int")
    zero = F.lit(0)
    new_side = ["download_id", "earlier_id", weight, zero]
    old_side = ["later_id", "download_id", zero, weight]
    comparison_keys = ["source_file", "download_id", "previous_download_id"]
    stack_expr = F.stack(F.lit(2), *new_side, *old_side).alias(
        "download_id", "previous_download_id", "now", "before"
    )
    record_counts = (
        records.select("source_file", *COMPARED_FIELDS, stack_expr)
        .dropna(subset=comparison_keys)
        .groupBy(*comparison_keys, *COMPARED_FIELDS)
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    new_count = F.col("now")
    old_count = F.col("before")
    unchanged_count = F.least("now", "before")
    return record_counts.groupBy(*comparison_keys).agg(
        F.sum(new_count - unchanged_count).alias("added"),
        F.sum(old_count - unchanged_count).alias("removed"),
        F.sum(unchanged_count).alias("unchanged"),
        total((new_count - old_count) * parse_number(F.col(COUNT))).alias(
            "count_change"
        ),
    )
