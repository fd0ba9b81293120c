"""Month-ahead daily traffic forecasts, for scheduling station closures for works."""

import calendar
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepfree.defaults import YEAR
from stepfree.plans.models.seasonality import (
    log_level_to_traffic,
    date_sequence,
    decompose,
    get_positive_traffic_days,
    weekly_baseline,
)
from stepfree.plans.terms import DAY, STATION
from stepfree.sources.tables import Tables

MIN_TRAINING_DAYS = 90

# Number of most recent observed days used to estimate a station's current level.
RECENT_DAYS = 28


def forecast_station_traffic(
    spark: SparkSession, data_dir: str, *, year: int = YEAR, month: int = 12
) -> DataFrame:
    """Forecast each station's daily traffic for a month from the earlier days of that year."""
    return forecast_month(
        get_positive_traffic_days(Tables(spark, data_dir).validations, year),
        year,
        month,
    )


def forecast_month(daily_traffic: DataFrame, year: int, month: int) -> DataFrame:
    """Return ``predicted`` traffic for every day of the month, with ``actual`` traffic where available.

    The forecast is the station's weekly baseline plus the median of its recent residuals. This assumes that
    station-level shifts persist and network-wide day effects are transient.
    """
    training = decompose(
        daily_traffic.filter(F.month(DAY) < month), MIN_TRAINING_DAYS
    ).days
    recency_rank = F.row_number().over(Window.partitionBy(STATION).orderBy(F.desc(DAY)))
    drift = F.median(F.when(F.col("age") <= RECENT_DAYS, F.col("residual")))
    stations = (
        training.withColumn("age", recency_rank)
        .groupBy(STATION)
        .agg(weekly_baseline().alias("week"), drift.alias("drift"))
    )

    forecast_dates = date_sequence(
        date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])
    )
    predicted = log_level_to_traffic(F.get("week", F.weekday(DAY)) + F.col("drift"))
    forecast = stations.withColumn(DAY, F.explode(forecast_dates)).select(
        STATION, DAY, predicted.alias("predicted")
    )
    actual = daily_traffic.filter(F.month(DAY) == month).withColumnRenamed(
        "traffic", "actual"
    )
    return forecast.join(actual, [STATION, DAY], "left")
