"""Duplicate detection for validations, within a year and across files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.defaults import YEAR
from stepfree.operators.dedup import find_duplicate_candidates
from stepfree.operators.ordering import number_rows
from stepfree.operators.profiling import key_frequencies
from stepfree.plans.terms import (
    CATEGORY,
    COUNT,
    DAY,
    STATION,
    STOP,
    get_dated_validations,
    filter_by_file_year,
    parse_station_id,
)
from stepfree.sources.tables import Tables

# Composite key that should uniquely identify a validation row.
UNIQUE_KEY = ["jour", STATION, "code_stif_arret", CATEGORY, COUNT]

# Grain of the counts: one per stop, day and ticket category.
MEASUREMENT_KEY = [*STOP, DAY, CATEGORY]


def validation_key_frequencies(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Check that a year's validations are unique per stop code, listing duplicate keys, most frequent first."""
    return find_duplicate_keys(
        filter_by_file_year(Tables(spark, data_dir).validations, year)
    )


def find_duplicate_keys(validations: DataFrame) -> DataFrame:
    """Return the ``UNIQUE_KEY`` values that occur more than once, ignoring keys that contain a null.

    The station id is parsed. All other key columns are compared as raw strings.
    """
    complete_key_rows = validations.withColumn(
        STATION, parse_station_id(validations, STATION)
    ).dropna(subset=UNIQUE_KEY)
    duplicate_keys = key_frequencies(complete_key_rows, UNIQUE_KEY).filter(
        F.col("row_count") > 1
    )
    return number_rows(duplicate_keys, [F.desc("row_count"), *UNIQUE_KEY], "sort_no")


def cross_file_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find measurements that are duplicated across period files and flag conflicting counts."""
    return find_cross_file_duplicates(Tables(spark, data_dir).validations)


def find_cross_file_duplicates(validations: DataFrame) -> DataFrame:
    """Return one row per (stop, day, category) key that appears in multiple files.

    A null count conflicts with any non-null count.
    """
    dated_validations = get_dated_validations(validations.dropna(subset=STOP))
    per_file_stats = (
        find_duplicate_candidates(
            dated_validations.select("row_ord", "source_file", *MEASUREMENT_KEY, COUNT),
            MEASUREMENT_KEY,
        )
        .groupBy(*MEASUREMENT_KEY, "source_file")
        .agg(
            F.count("*").alias("rows"),
            F.count(COUNT).alias("counted"),
            F.min("row_ord").alias("first_ord"),
            F.min(COUNT).alias("lowest"),
            F.max(COUNT).alias("highest"),
        )
    )
    row_count = F.sum("rows")
    non_null_count = F.sum("counted")
    min_count = F.min("lowest")
    max_count = F.max("highest")
    return (
        per_file_stats.groupBy(*MEASUREMENT_KEY)
        .agg(
            F.count("*").alias("files"),
            row_count.alias("row_count"),
            F.min_by("source_file", "first_ord").alias("first_file"),
            min_count.alias("min_count"),
            max_count.alias("max_count"),
            (
                (non_null_count > 0)
                & ((non_null_count < row_count) | (min_count < max_count))
            ).alias("conflicting"),
        )
        .filter(F.col("files") > 1)
    )
