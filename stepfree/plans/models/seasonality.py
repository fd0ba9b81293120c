"""Seasonal decomposition used for forecasting, imputation and change point detection.

Log daily traffic is modelled as the station's weekday baseline, plus a network-wide day effect (holidays,
strikes), plus a residual. Both components are medians, making them robust to outliers such as gate
failures. Windows are partitioned by station and hold at most one year of daily rows.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepfree.operators.sizing import limit_task_size, partition_for_windows
from stepfree.plans.terms import DAY, STATION, get_dated_validations, is_valid_station
from stepfree.plans.traffic.series import aggregate_daily_traffic
from stepfree.storage.scratch import materialize

# Days with fewer reporting stations aren't representative of the network and get no day effect.
MIN_STATIONS_PER_DAY = 3

# The log of the largest double, used as a cap to keep estimates finite.
MAX_LOG_TRAFFIC = 709.0


@dataclass(frozen=True)
class Decomposition:
    """``days`` has each day's ``weekday``, baseline (``usual``) and ``residual``; ``day_effects`` is keyed by date."""

    days: DataFrame
    day_effects: DataFrame


def get_positive_traffic_days(validations: DataFrame, year: int) -> DataFrame:
    """Return a year's daily traffic for valid stations, keeping only days with positive traffic."""
    dated_validations = get_dated_validations(validations, [year]).filter(
        is_valid_station()
    )
    with limit_task_size(validations):
        return materialize(
            aggregate_daily_traffic(dated_validations).filter(F.col("traffic") > 0)
        )


def decompose(daily_traffic: DataFrame, min_days: int) -> Decomposition:
    """Fit the model to one year's daily traffic, for stations with at least ``min_days`` observed days."""
    weekday_window = Window.partitionBy(STATION, "weekday")
    log_level = F.log1p("traffic")
    daily_traffic = partition_for_windows(daily_traffic, STATION)
    observed = daily_traffic.withColumns(
        {
            "weekday": F.weekday(DAY),
            "station_days": F.count("*").over(Window.partitionBy(STATION)),
        }
    ).filter(F.col("station_days") >= min_days)

    # Round to two decimals to keep the percentile buffer small regardless of station count. Weight by series
    # length, because a short series can't separate its baseline from seasonal effects.
    deviation = (
        F.rint((log_level - F.median(log_level).over(weekday_window)) * 100) / 100
    )
    day_effects = materialize(
        observed.withColumn("deviation", deviation)
        .groupBy(DAY)
        .agg(
            F.percentile("deviation", 0.5, F.col("station_days")).alias("day_effect"),
            F.count("*").alias("stations"),
        )
        .filter(F.col("stations") >= MIN_STATIONS_PER_DAY)
        .drop("stations")
    )
    adjusted = log_level - F.col("day_effect")
    fitted = with_day_effects(observed, day_effects).withColumn(
        "usual", F.median(adjusted).over(weekday_window)
    )
    return Decomposition(
        fitted.withColumn("residual", adjusted - F.col("usual")), day_effects
    )


def with_day_effects(df: DataFrame, day_effects: DataFrame) -> DataFrame:
    """Add ``day_effect``, defaulting to 0. A year has at most 366 effects, so they are safe to broadcast."""
    return df.join(F.broadcast(day_effects), DAY, "left").fillna({"day_effect": 0.0})


def weekly_baseline() -> Column:
    """Aggregate a station's decomposed days into weekday baselines, Monday first; missing weekdays use the mean."""
    levels = (
        F.max(F.when(F.col("weekday") == weekday, F.col("usual")))
        for weekday in range(7)
    )
    return F.array(*(F.coalesce(level, F.avg("usual")) for level in levels))


def date_sequence(start_date: date, end_date: date) -> Column:
    """Return an array of dates from ``start_date`` to ``end_date``, inclusive."""
    return F.sequence(
        *(F.lit(bound.isoformat()).cast("date") for bound in (start_date, end_date))
    )


def log_level_to_traffic(log_level: Column) -> Column:
    """Convert a log-scale level to a finite, non-negative number of entries."""
    return F.expm1(F.greatest(F.least(log_level, F.lit(MAX_LOG_TRAFFIC)), F.lit(0.0)))
