"""Daily and monthly traffic aggregations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepfree.defaults import YEAR
from stepfree.functions.dates import parse_day
from stepfree.functions.numbers import percentage, total
from stepfree.plans.priority import TOTAL, first_counts
from stepfree.plans.terms import (
    CATEGORY,
    COUNT,
    DAY,
    SCORE,
    STATION,
    STOP,
    get_dated_validations,
    filter_by_file_year,
    compute_station_scores,
    cast_validations,
)
from stepfree.sources.tables import Tables

ROLLING_WINDOW_DAYS = 7


def aggregate_daily_traffic(dated_validations: DataFrame) -> DataFrame:
    """Sum ``traffic`` per station and day, keeping only the first count per stop and category across all files."""
    counts = first_counts(dated_validations, [DAY, *STOP, CATEGORY])
    return counts.groupBy(STATION, DAY).agg(total(COUNT).alias("traffic"))


def station_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each station's daily traffic over all years, with its score and a seven-day rolling mean."""
    tables = Tables(spark, data_dir)
    daily_traffic = with_rolling_mean(
        aggregate_daily_traffic(get_dated_validations(tables.validations))
    )
    return daily_traffic.join(
        compute_station_scores(tables.stop_areas, tables.accessibility), STATION, "left"
    )


def with_rolling_mean(daily_traffic: DataFrame) -> DataFrame:
    """Add the trailing seven-day mean, including the current day. Missing days are skipped, not treated as zero."""
    # A station has at most one row per calendar day, so window partitions stay small even for the busiest station.
    rolling_window = (
        Window.partitionBy(STATION)
        .orderBy(F.unix_date(DAY))
        .rangeBetween(1 - ROLLING_WINDOW_DAYS, 0)
    )
    return daily_traffic.withColumn("mean_7d", F.avg("traffic").over(rolling_window))


def monthly_traffic_by_score(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Report the share of entries by station score for each month and ticket category."""
    tables = Tables(spark, data_dir)
    return compute_monthly_shares(
        filter_by_file_year(tables.validations, year),
        compute_station_scores(tables.stop_areas, tables.accessibility),
    )


def compute_monthly_shares(validations: DataFrame, scores: DataFrame) -> DataFrame:
    """Aggregate gold traffic by month, category and score. Null keys form their own groups."""
    group_keys = ["month_start", CATEGORY]
    return (
        first_counts(cast_validations(validations))
        .withColumn("month_start", F.trunc(parse_day(F.col("jour")), "month"))
        .groupBy(STATION, *group_keys)
        .agg(F.sum(COUNT).alias("entries"))
        .join(scores, STATION)
        .groupBy(*group_keys, SCORE)
        .agg(F.count("*").alias("stations"), total("entries").alias(TOTAL))
        .withColumn(
            "share_pct",
            percentage(TOTAL, F.sum(TOTAL).over(Window.partitionBy(*group_keys))),
        )
    )
