"""Detect days with a network-wide drop in traffic, such as strikes or data collection failures."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepfree.defaults import YEAR
from stepfree.functions.numbers import percentage
from stepfree.plans.terms import DAY, STATION, get_dated_validations, is_valid_station
from stepfree.plans.traffic.series import aggregate_daily_traffic
from stepfree.sources.tables import Tables

# Minimum observations of the same weekday within a period needed to compute a station's baseline traffic.
MIN_COMPARABLE_DAYS = 3


def network_disruption_days(
    spark: SparkSession, data_dir: str, *, year: int = YEAR, below_share: float = 0.5
) -> DataFrame:
    """List the days in ``year`` on which most stations fell far below their baseline, with the traffic lost."""
    validations = get_dated_validations(
        Tables(spark, data_dir).validations, [year]
    ).filter(is_valid_station())
    return find_disruptions(aggregate_daily_traffic(validations), below_share)


def find_disruptions(daily_traffic: DataFrame, below_share: float) -> DataFrame:
    """Return the days on which over half of the stations with a baseline fell below ``below_share`` of it.

    The baseline is a station's median for that weekday in the month, falling back to the year if there are too few
    observations. ``stations`` counts all reporting stations. ``unjudged_stations`` counts those without a positive
    baseline, which are excluded from ``lost_traffic``.
    """

    def weekday_median(period: str) -> Column:
        weekday_window = Window.partitionBy(
            STATION, F.trunc(DAY, period), F.weekday(DAY)
        )
        return F.when(
            F.count("*").over(weekday_window) >= MIN_COMPARABLE_DAYS,
            F.median("traffic").over(weekday_window),
        )

    baseline = F.col("usual")
    traffic = F.col("traffic")
    return (
        daily_traffic.repartition(STATION)
        .withColumn(
            "usual", F.coalesce(weekday_median("month"), weekday_median("year"))
        )
        .withColumn("usual", F.when(baseline > 0, baseline))
        .groupBy(DAY)
        .agg(
            F.count("*").alias("stations"),
            F.count_if(baseline.isNull()).alias("unjudged_stations"),
            F.count_if(traffic < baseline * below_share).alias("affected_stations"),
            F.sum(baseline - traffic).alias("lost_traffic"),
            percentage(
                F.sum(F.when(baseline.isNotNull(), traffic)), F.sum(baseline)
            ).alias("traffic_pct"),
        )
        .filter(
            F.col("affected_stations") * 2
            > F.col("stations") - F.col("unjudged_stations")
        )
    )
