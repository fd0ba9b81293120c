"""Intermediate results of each bronze-to-gold transformation, for debugging unexpected ranks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.defaults import INCLUDED_STOP_TYPES, YEAR
from stepfree.operators.joins import lookup_join
from stepfree.plans.priority import first_counts, compute_station_totals
from stepfree.plans.terms import (
    AREA_LABELS,
    LEVEL,
    LEVEL_NAME,
    STATION,
    area_id,
    filter_eligible_areas,
    filter_by_file_year,
    join_area_ratings,
    cast_validations,
    select_worst_areas,
)
from stepfree.sources.tables import Tables


def clean_validations(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Return a year's validations with typed station, count and day columns, dropping null stations."""
    return cast_validations(
        filter_by_file_year(Tables(spark, data_dir).validations, year)
    ).dropna(subset=STATION)


def clean_stop_areas(
    spark: SparkSession,
    data_dir: str,
    *,
    kept_types: Sequence[str] = INCLUDED_STOP_TYPES
) -> DataFrame:
    """Return the stop areas eligible for silver, with a numeric station id."""
    eligible_areas = filter_eligible_areas(
        Tables(spark, data_dir).stop_areas, kept_types
    )
    return eligible_areas.select(
        F.col("row_ord").alias("area_ord"), "zdaid", STATION, *AREA_LABELS
    )


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every accessibility rating with its stop area id."""
    ratings = Tables(spark, data_dir).accessibility
    return ratings.select(
        F.col("row_ord").alias("rating_ord"),
        area_id().alias("zdaid"),
        LEVEL,
        LEVEL_NAME,
    )


def bridge_join(spark: SparkSession, data_dir: str, *, year: int = YEAR) -> DataFrame:
    """Join validations to their station's eligible stop areas, rated or not. This fan-out duplicates counts."""
    validations = clean_validations(spark, data_dir, year=year).select(
        STATION, "row_ord"
    )
    areas = clean_stop_areas(spark, data_dir).select(STATION, "area_ord", "zdaid")
    return lookup_join(
        validations.withColumnRenamed("row_ord", "validation_ord"), areas, [STATION]
    )


def attribute_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join eligible stop areas to their ratings, dropping unrated areas."""
    tables = Tables(spark, data_dir)
    rated_areas = join_area_ratings(tables.stop_areas, tables.accessibility)
    return rated_areas.select(
        STATION, "area_ord", "rating_ord", "zdaid", *AREA_LABELS, LEVEL, LEVEL_NAME
    )


def dedup_keep_first(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Deduplicate validations, keeping the first row per station, day and ticket category."""
    return first_counts(clean_validations(spark, data_dir, year=year))


def station_year_totals(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Return the deduplicated total for every station with rows in the year, including unranked stations."""
    return compute_station_totals(clean_validations(spark, data_dir, year=year))


def station_worst_areas(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Return each rated station's lowest-rated area and its total, which is null if it has no validations."""
    tables = Tables(spark, data_dir)
    worst_areas = select_worst_areas(tables.stop_areas, tables.accessibility)
    return worst_areas.join(
        station_year_totals(spark, data_dir, year=year), STATION, "left"
    )
