"""Audits of the JSON exports: field profiles and changes between consecutive snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepfree.functions.json_values import json_kind
from stepfree.functions.text import first_matching_label, concat_matching_labels
from stepfree.operators.dedup import first_per_key
from stepfree.operators.joins import lookup_join
from stepfree.plans.terms import AREA_LABELS, parse_station_id
from stepfree.sources import exports
from stepfree.sources.tables import Tables

JSON_KINDS = ("array", "boolean", "number", "object", "string")
TRACKED_FIELDS = ["station", *AREA_LABELS]


def export_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types of each export to detect schema drift at the source."""
    return profile_fields(Tables(spark, data_dir).json_exports)


def profile_fields(pages: DataFrame) -> DataFrame:
    """Return the missing count, null count and observed JSON types per snapshot and top-level field."""
    snapshot_keys = ["dataset", "fetched_at"]
    kind = F.col("kind")
    exploded_fields = F.posexplode_outer("record").alias("place", "field_name", "value")
    field_stats = (
        exports.parse_raw_records(pages)
        .select(*snapshot_keys, exploded_fields)
        .withColumn("kind", json_kind(F.col("value")))
        .groupBy(*snapshot_keys, "field_name")
        .agg(
            # Count each record at its first field so that the pages are parsed only once.
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("records_opened"),
            F.count("*").alias("present"),
            F.count_if(kind == "null").alias("null_values"),
            concat_matching_labels(
                {name: F.bool_or(kind == name) for name in JSON_KINDS}
            ).alias("json_kinds"),
        )
    )
    return (
        field_stats.withColumn(
            "records", F.sum("records_opened").over(Window.partitionBy(*snapshot_keys))
        )
        .withColumn("absent_values", F.col("records") - F.col("present"))
        .dropna(subset="field_name")
        .select(
            *snapshot_keys,
            "field_name",
            "records",
            "absent_values",
            "null_values",
            "json_kinds"
        )
    )


def stop_area_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stop areas that were added, removed or changed between successive exports."""
    return compare_area_snapshots(Tables(spark, data_dir).json_exports)


def compare_area_snapshots(pages: DataFrame) -> DataFrame:
    """Return one row per snapshot and ``zdaid`` that differs from the previous snapshot.

    Each snapshot is deduplicated by ``zdaid``, keeping the first record.
    """
    pages = exports.filter_pages_by_dataset(pages, exports.STOP_AREAS)
    records = exports.parse_typed_records(pages, exports.STOP_AREAS)
    areas = records.withColumn("station", parse_station_id(records, "zdcid"))
    versions = first_per_key(
        areas, ["fetched_at", "zdaid"], exports.RECORD_ORDER, TRACKED_FIELDS
    )

    # Each version is the new side of its own snapshot's diff and the old side of the next snapshot's diff.
    new_side = [F.when(F.col("snapshot_no") > 1, F.col("fetched_at")), F.lit(True)]
    old_side = [F.col("next_at"), F.lit(False)]
    stack_expr = F.stack(F.lit(2), *new_side, *old_side).alias("fetched_at", "is_new")
    is_new = F.col("is_new")
    version = F.struct(*TRACKED_FIELDS)
    version_pairs = (
        lookup_join(versions, exports.build_snapshot_timeline(pages), ["fetched_at"])
        .select("zdaid", *TRACKED_FIELDS, stack_expr)
        .dropna(subset=["fetched_at", "zdaid"])
        .groupBy("fetched_at", "zdaid")
        .agg(
            F.max(F.when(~is_new, version)).alias("old"),
            F.max(F.when(is_new, version)).alias("new"),
        )
    )
    old, new = F.col("old"), F.col("new")
    changed_fields = concat_matching_labels(
        {name: ~old[name].eqNullSafe(new[name]) for name in TRACKED_FIELDS}
    )
    change_conditions = {
        "added": old.isNull(),
        "removed": new.isNull(),
        "changed": changed_fields != "",
    }
    return version_pairs.select(
        "fetched_at",
        "zdaid",
        first_matching_label(change_conditions).alias("change_kind"),
        old["station"].alias("old_station"),
        new["station"].alias("new_station"),
        F.when(old.isNotNull() & new.isNotNull(), changed_fields).alias(
            "changed_fields"
        ),
    ).dropna(subset="change_kind")
