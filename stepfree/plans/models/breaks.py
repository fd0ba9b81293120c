"""Change point detection for sustained shifts in station traffic, e.g. from gate failures or a new entrance."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepfree.defaults import YEAR
from stepfree.plans.models.seasonality import (
    log_level_to_traffic,
    decompose,
    get_positive_traffic_days,
)
from stepfree.plans.terms import DAY, STATION
from stepfree.sources.tables import Tables

# Minimum shift in standard errors, to avoid false positives at low-traffic and noisy stations.
MIN_CHANGE_POINT_STRENGTH = 5.0

# Converts the median absolute day-to-day difference to a standard deviation, assuming Gaussian noise.
MEDIAN_DIFF_TO_SIGMA = 1.048


def detect_traffic_breaks(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    min_days: int = 14,
    min_ratio: float = 1.25
) -> DataFrame:
    """Detect sustained level shifts in each station's daily traffic, and estimate their impact on its total.

    A shift must change the level by a factor of at least ``min_ratio``, up or down, and have ``min_days`` observed
    days on each side. Weekly seasonality, network-wide seasonal effects and short outages are ignored.
    """
    return detect_change_points(
        get_positive_traffic_days(Tables(spark, data_dir).validations, year),
        min_days,
        min_ratio,
    )


def detect_change_points(
    daily_traffic: DataFrame, min_days: int, min_ratio: float
) -> DataFrame:
    """Return one row per change point, dated by the first day at the new level.

    The levels are typical daily entries in the segments before and after, bounded by the adjacent change points.
    ``excess_traffic`` is the following segment's traffic above the previous level; it is negative after a drop.
    """
    min_shift = math.log(min_ratio)
    candidates = _flag_candidate_change_points(
        decompose(daily_traffic, 2 * min_days).days, min_days, min_shift
    )
    # Reject candidates whose segment medians differ too little, merging the segments on either side.
    is_confirmed = F.col("is_break") & (F.abs("shift") >= min_shift)
    confirmed = _add_segment_stats(candidates).withColumn("is_break", is_confirmed)
    segment_stats = _add_segment_stats(confirmed).withColumn(
        "typical", F.avg("usual").over(Window.partitionBy(STATION))
    )

    shift = F.col("shift")
    level_after = F.col("typical") + F.col("stretch_level")
    return segment_stats.filter(is_confirmed).select(
        STATION,
        F.col(DAY).alias("break_day"),
        F.when(shift > 0, "rise").otherwise("drop").alias("direction"),
        "days_before",
        F.col("stretch_days").alias("days_after"),
        log_level_to_traffic(level_after - shift).alias("level_before"),
        log_level_to_traffic(level_after).alias("level_after"),
        (F.expm1(shift) * 100).alias("change_pct"),
        (-F.expm1(-shift) * F.col("stretch_traffic")).alias("excess_traffic"),
    )


def _flag_candidate_change_points(
    decomposed: DataFrame, min_days: int, min_shift: float
) -> DataFrame:
    """Set ``is_break`` at significant local maxima of the absolute difference between leading and trailing means."""
    series_window = Window.partitionBy(STATION).orderBy(DAY)
    residual, step = F.col("residual"), F.col("step")
    previous = F.lag(residual).over(series_window)
    following = F.lead(residual).over(series_window)
    # A three-day rolling median removes isolated spikes while preserving step edges.
    smoothed = decomposed.withColumns(
        {
            "smooth": F.least(
                F.greatest(residual, F.least(previous, following)),
                F.greatest(previous, following),
            ),
            "jitter": F.abs(residual - previous),
            "place": F.row_number().over(series_window),
        }
    )
    leading_mean = F.avg("smooth").over(series_window.rowsBetween(0, min_days - 1))
    trailing_mean = F.avg("smooth").over(series_window.rowsBetween(-min_days, -1))
    has_full_windows = F.col("place").between(
        min_days + 1, F.col("station_days") - min_days + 1
    )
    sigma = F.median("jitter").over(Window.partitionBy(STATION)) * MEDIAN_DIFF_TO_SIGMA
    scored = smoothed.withColumns(
        {
            "step": F.when(
                has_full_windows, F.abs(leading_mean - trailing_mean)
            ).otherwise(0.0),
            "threshold": F.greatest(
                sigma * math.sqrt(2 / min_days) * MIN_CHANGE_POINT_STRENGTH,
                F.lit(min_shift),
            ),
        }
    )
    is_peak = (step > F.max(step).over(series_window.rowsBetween(1 - min_days, -1))) & (
        step >= F.max(step).over(series_window.rowsBetween(0, min_days - 1))
    )
    flagged = scored.withColumn("is_break", (step >= F.col("threshold")) & is_peak)
    return flagged.select(*decomposed.columns, "is_break")


def _add_segment_stats(flagged: DataFrame) -> DataFrame:
    """Add segment statistics to each day. At a change point, ``shift`` is the change from the previous segment."""
    series_window = Window.partitionBy(STATION).orderBy(DAY)
    segment_window = Window.partitionBy(STATION, "stretch_no")
    stat_columns = {
        "stretch_level": F.median("residual").over(segment_window),
        "stretch_days": F.count("*").over(segment_window),
        "stretch_traffic": F.sum("traffic").over(segment_window),
    }
    lag_columns = {
        "shift": F.col("stretch_level") - F.lag("stretch_level").over(series_window),
        "days_before": F.lag("stretch_days").over(series_window),
    }
    segmented = flagged.withColumn(
        "stretch_no", F.count_if("is_break").over(series_window)
    )
    return segmented.withColumns(stat_columns).withColumns(lag_columns)
