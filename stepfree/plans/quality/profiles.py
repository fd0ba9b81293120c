"""Data profiling for the bronze layer: per table, per column and per file."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.defaults import YEAR
from stepfree.functions.numbers import parse_number, percentage, total
from stepfree.operators.joins import lookup_join
from stepfree.operators.profiling import profile_columns, key_frequencies, run_checks
from stepfree.plans.quality.duplicates import UNIQUE_KEY
from stepfree.plans.terms import (
    COUNT,
    DAY,
    STATION,
    area_id,
    get_known_stations,
    filter_by_file_year,
    parse_station_id,
    cast_stop_areas,
    cast_validations,
)
from stepfree.sources.tables import BRONZE_TABLES, Tables
from stepfree.storage.lake import Lake
from stepfree.storage.writers import replace_slice


def profile_bronze(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None, year: int = YEAR
) -> DataFrame:
    """Audit the three bronze tables for volume, quality and joinability, and store the report."""
    tables = Tables(spark, data_dir)
    target = Lake.at(spark, lake_dir).profile(year)
    replace_slice(
        audit_bronze(
            filter_by_file_year(tables.validations, year),
            tables.stop_areas,
            tables.accessibility,
        ),
        target,
    )
    return target.read(spark)


def audit_bronze(
    validations: DataFrame, stop_areas: DataFrame, accessibility: DataFrame
) -> DataFrame:
    """Return the data quality metrics to review before building silver, as (table, check, value) rows."""
    return _union_reports(
        {
            "validations": _audit_validations(validations, stop_areas),
            "stop_areas": _audit_stop_areas(stop_areas),
            "accessibility": _audit_ratings(accessibility, stop_areas),
        }
    )


def _audit_validations(validations: DataFrame, stop_areas: DataFrame) -> DataFrame:
    row_count = F.col("row_count")
    parsed_count = parse_number(F.col(COUNT))
    has_complete_key = reduce(
        lambda left, right: left & right, map(F.isnotnull, UNIQUE_KEY)
    )
    station_stats = (
        key_frequencies(
            validations.withColumn(STATION, parse_station_id(validations, STATION)),
            UNIQUE_KEY,
        )
        .groupBy(STATION)
        .agg(
            F.sum(row_count).alias("rows"),
            F.sum(F.when(parsed_count.isNull(), row_count)).alias("missing_counts"),
            F.sum(F.when(has_complete_key, row_count - 1)).alias("repeated_rows"),
            F.sum(parsed_count * row_count).alias("entries"),
        )
    )
    checks = {
        "rows": total("rows"),
        "missing_counts": total("missing_counts"),
        "no_station_pct": percentage(
            total(F.when(F.isnull(STATION), F.col("entries"))), total("entries")
        ),
        "orphan_rows": total(F.when(F.isnull("is_known"), F.col("rows"))),
        "repeated_rows": total("repeated_rows"),
    }
    return run_checks(
        station_stats.join(get_known_stations(stop_areas), STATION, "left"), checks
    )


def _audit_stop_areas(stop_areas: DataFrame) -> DataFrame:
    area_stats = (
        cast_stop_areas(stop_areas)
        .groupBy("zdaid")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.isnull("zdatype")).alias("null_types"),
            F.coalesce(F.min(STATION) == F.max(STATION), F.lit(False)).alias(
                "has_one_station"
            ),
        )
    )
    id_checks = {
        "rows": total("rows"),
        "null_types": total("null_types"),
        "repeated_ids": total(F.col("rows") - 1),
        "one_station_per_area": F.count_if(
            F.isnotnull("zdaid") & ~F.col("has_one_station")
        )
        == 0,
    }
    name_town_cols = ["zdaname", "zdatown"]
    name_counts = key_frequencies(
        stop_areas.select(*name_town_cols, "zdaid").dropna().distinct(), name_town_cols
    )
    return run_checks(area_stats, id_checks).union(
        run_checks(name_counts, {"homonyms": F.count_if(F.col("row_count") > 1)})
    )


def _audit_ratings(accessibility: DataFrame, stop_areas: DataFrame) -> DataFrame:
    id_counts = key_frequencies(accessibility, ["stop_point_id"]).withColumn(
        "zdaid", area_id()
    )
    known_areas = (
        stop_areas.select("zdaid").distinct().withColumn("is_known", F.lit(True))
    )
    joined = lookup_join(id_counts, known_areas, ["zdaid"], "left")
    unmatched_count = total(F.when(F.isnull("is_known"), F.col("row_count")))
    checks = {
        "rows": total("row_count"),
        "repeated_ids": total(F.col("row_count") - 1),
        "unmatched_rows": unmatched_count,
        "unmatched_pct": percentage(unmatched_count, total("row_count")),
    }
    return run_checks(joined, checks)


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, row count and missing-value rate of every column in the bronze tables."""
    tables = Tables(spark, data_dir)
    return _union_reports(
        {name: profile_columns(tables.read_all_columns(name)) for name in BRONZE_TABLES}
    )


def per_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume, station count and date range of each period file."""
    return profile_files(Tables(spark, data_dir).validations)


def profile_files(validations: DataFrame) -> DataFrame:
    """Return one row of statistics per ``source_file``. Different formats of the same date count as one day."""
    return (
        cast_validations(validations)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(STATION).alias("stations"),
            F.count_distinct(DAY).alias("distinct_days"),
            F.min(DAY).alias("first_day"),
            F.max(DAY).alias("last_day"),
            F.count_if(F.isnull(COUNT)).alias("missing_counts"),
            total(COUNT).alias("total_count"),
        )
    )


def _union_reports(reports: dict[str, DataFrame]) -> DataFrame:
    labelled_reports = (
        report.select(F.lit(name).alias("table_name"), "*")
        for name, report in reports.items()
    )
    return reduce(DataFrame.unionByName, labelled_reports)
