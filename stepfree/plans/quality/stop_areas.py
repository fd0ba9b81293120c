"""Audits of the stop area bridge table: shared names, near-duplicates, null types and conflicting station ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.functions.text import first_matching_label, fold
from stepfree.operators.dedup import first_per_key
from stepfree.operators.grid import find_pairs_within_radius
from stepfree.operators.ordering import number_rows
from stepfree.plans.terms import (
    AREA_LABELS,
    POSITION,
    STATION,
    cast_stop_areas,
    with_rating_stats,
)
from stepfree.sources.tables import Tables

# A stop area name that occurs in several towns.
EXAMPLE_NAME = "Parc de Vélorune"

# Areas with the same name and type within this many metres are treated as duplicates.
DUPLICATE_RADIUS_M = 50


def stop_area_homonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct stop areas for each name and town, highest count first."""
    return count_homonyms(Tables(spark, data_dir).stop_areas)


def count_homonyms(stop_areas: DataFrame) -> DataFrame:
    """Count the distinct areas and stations for each exact (name, town) pair."""
    name_town_cols = ["zdaname", "zdatown"]
    by_name_town = (
        cast_stop_areas(stop_areas)
        .dropna(subset=name_town_cols)
        .groupBy(*name_town_cols)
    )
    name_counts = by_name_town.agg(
        F.count_distinct("zdaid").alias("areas"),
        F.count_distinct(STATION).alias("stations"),
    )
    return number_rows(name_counts, [F.desc("areas"), *name_town_cols], "sort_no")


def stop_area_lookup(
    spark: SparkSession, data_dir: str, *, name: str = EXAMPLE_NAME
) -> DataFrame:
    """Look up stop areas by exact name, to check whether they belong to different stations."""
    matching_areas = Tables(spark, data_dir).stop_areas.filter(F.col("zdaname") == name)
    return matching_areas.select("row_ord", "zdaid", "zdcid", *AREA_LABELS)


def untyped_stop_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stop areas that silver drops for having a null type, and whether any ratings are lost as a result."""
    tables = Tables(spark, data_dir)
    return find_untyped(tables.stop_areas, tables.accessibility)


def find_untyped(stop_areas: DataFrame, accessibility: DataFrame) -> DataFrame:
    """Return each row with a null type, with its area's rating count and lowest accessibility level."""
    untyped_areas = with_rating_stats(
        stop_areas.filter(F.isnull("zdatype")), accessibility
    )
    return untyped_areas.select(
        "row_ord", "zdaid", "zdcid", "zdaname", "zdatown", "ratings", "lowest_level"
    )


def duplicate_area_versions(
    spark: SparkSession, data_dir: str, *, within_m: int = DUPLICATE_RADIUS_M
) -> DataFrame:
    """Find pairs of stop areas that are likely duplicates rather than distinct places with the same name."""
    return find_near_duplicate_areas(Tables(spark, data_dir).stop_areas, within_m)


def find_near_duplicate_areas(
    stop_areas: DataFrame, within_m: int = DUPLICATE_RADIUS_M
) -> DataFrame:
    """Return pairs of area ids with the same normalized name and type, within ``within_m`` metres of each other.

    Only the first row for each id is compared.
    """
    value_cols = ["zdaname", "zdatype", STATION, *POSITION]
    areas = (
        first_per_key(cast_stop_areas(stop_areas), ["zdaid"], ["row_ord"], value_cols)
        .withColumn("zdaname", fold("zdaname"))
        .filter(F.col("zdaname") != "")
        .dropna(subset=["zdaid", "zdatype", *POSITION])
    )
    return find_pairs_within_radius(
        areas, "zdaid", within_m, alike=["zdaname", "zdatype"]
    ).select(
        F.col("zdaid").alias("zdaid_a"),
        F.col("other.zdaid").alias("zdaid_b"),
        "distance_m",
        F.coalesce(F.col(STATION) == F.col("other")[STATION], F.lit(False)).alias(
            "same_station"
        ),
    )


def area_station_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stop area ids that are duplicated or don't map to exactly one station."""
    return find_conflicts(Tables(spark, data_dir).stop_areas)


def find_conflicts(stop_areas: DataFrame) -> DataFrame:
    """Return one row per ``zdaid`` that fails a check. Station ids are compared as numbers, not raw strings."""
    row_count = F.count("*")
    station_count = F.count_distinct(STATION)
    failure_conditions = {
        "no_station": station_count == 0,
        "several_stations": station_count > 1,
        "repeated": row_count > 1,
    }
    return (
        cast_stop_areas(stop_areas)
        .groupBy("zdaid")
        .agg(
            row_count.alias("row_count"),
            station_count.alias("stations"),
            first_matching_label(failure_conditions).alias("problem"),
            F.min(STATION).alias("min_station"),
            F.max(STATION).alias("max_station"),
        )
        .dropna(subset=["zdaid", "problem"])
    )
