"""Date coverage checks: missing years, out-of-range dates and gaps in the daily series."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepfree.defaults import FIRST_YEAR, LAST_YEAR, YEAR
from stepfree.functions.dates import parse_day
from stepfree.operators.profiling import key_frequencies
from stepfree.plans.terms import (
    COUNT,
    DAY,
    STATION,
    get_dated_validations,
    build_year_spine,
    filter_by_file_year,
    cast_validations,
    with_file_year,
)
from stepfree.sources.tables import Tables


def range_violations(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Report zero or negative counts and null or out-of-range dates in each of a year's source files."""
    return count_range_violations(Tables(spark, data_dir).validations, year)


def count_range_violations(validations: DataFrame, year: int) -> DataFrame:
    """Count violations per source file for the year. A row can fail both a count check and a date check."""
    return (
        cast_validations(filter_by_file_year(validations, year))
        .groupBy("source_file")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col(COUNT) == 0).alias("zero_counts"),
            F.count_if(F.col(COUNT) < 0).alias("negative_counts"),
            F.count_if(F.year(DAY) < year).alias("early_days"),
            F.count_if(F.year(DAY) > year).alias("future_days"),
            F.count_if(F.isnull(DAY)).alias("missing_days"),
        )
    )


def year_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR
) -> DataFrame:
    """Report whether each year in the range is present and how many of its days have data."""
    return compute_year_coverage(
        Tables(spark, data_dir).validations, range(first_year, last_year + 1)
    )


def compute_year_coverage(validations: DataFrame, years: range) -> DataFrame:
    """Return one row per year, including missing years. Files are assigned to a year by key, and rows by date."""
    files_by_year = with_file_year(
        validations.select("source_file").distinct(), years
    ).groupBy("data_year")
    date_coverage = (
        key_frequencies(validations, ["jour"])
        .withColumn(DAY, parse_day(F.col("jour")))
        .groupBy(F.year(DAY).alias("data_year"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count_distinct(DAY).alias("days_present"),
        )
    )
    days_in_year = F.dayofyear(F.make_date("data_year", F.lit(12), F.lit(31)))
    return (
        build_year_spine(validations.sparkSession, years)
        .join(files_by_year.agg(F.count("*").alias("files")), "data_year", "left")
        .join(date_coverage, "data_year", "left")
        .fillna(0)
        .withColumn("days_missing", days_in_year - F.col("days_present"))
        .withColumn("is_present", (F.col("files") > 0) & (F.col("row_count") > 0))
    )


def station_date_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR
) -> DataFrame:
    """Find date gaps in each station's daily series and in the network-wide series."""
    return find_gaps(
        Tables(spark, data_dir).validations, range(first_year, last_year + 1)
    )


def find_gaps(validations: DataFrame, years: range) -> DataFrame:
    """Return one row per gap between two observed dates. Network-wide gaps have a null station."""
    series_key = F.explode(F.array(STATION, F.lit(None))).alias(STATION)
    observed_days = (
        get_dated_validations(validations, years).select(series_key, DAY).distinct()
    )
    # A series has at most one row per date, so window partitions stay small even for the busiest station.
    previous_day = F.lag(DAY).over(Window.partitionBy(STATION).orderBy(DAY))
    return observed_days.select(
        STATION,
        F.date_add(previous_day, 1).alias("gap_start"),
        F.date_sub(DAY, 1).alias("gap_end"),
        (F.datediff(DAY, previous_day) - 1).cast("bigint").alias("missing_days"),
    ).filter(F.col("missing_days") > 0)
