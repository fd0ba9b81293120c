"""Impute traffic for missing days so that annual totals are comparable."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.defaults import YEAR
from stepfree.plans.models.seasonality import (
    log_level_to_traffic,
    date_sequence,
    decompose,
    get_positive_traffic_days,
    weekly_baseline,
    with_day_effects,
)
from stepfree.plans.priority import TOTAL, rank_stations
from stepfree.plans.terms import DAY, STATION, compute_station_scores
from stepfree.sources.tables import Tables
from stepfree.storage.scratch import materialize

WEEKDAYS = range(7)

# Minimum observed days per station for daily estimates. Annual totals require only one.
MIN_KNOWN_DAYS = 14

# Hold out one in N observed days to evaluate imputation accuracy.
HOLDOUT_MODULUS = 10

# Shrinkage priors: a monthly or weekday estimate gets 50% weight at this many observed days.
MONTH_PRIOR_DAYS, WEEKDAY_PRIOR_DAYS = 3, 0.5


def impute_missing_days(
    spark: SparkSession, data_dir: str, *, year: int = YEAR, hold_out: bool = True
) -> DataFrame:
    """Impute each station's traffic for the missing days of a year.

    With ``hold_out``, a tenth of the observed days are also imputed and returned with their ``actual`` traffic.
    """
    daily_traffic = get_positive_traffic_days(Tables(spark, data_dir).validations, year)
    is_held_out = F.lit(hold_out) & (
        (F.col(STATION) + F.dayofyear(DAY)) % HOLDOUT_MODULUS == 0
    )
    actual = daily_traffic.filter(is_held_out).withColumnRenamed("traffic", "actual")
    return estimate_missing_days(
        daily_traffic.filter(~is_held_out), year, MIN_KNOWN_DAYS
    ).join(actual, [STATION, DAY], "left")


def ranking_by_completed_year(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Rank stations using observed plus imputed annual traffic, so that incomplete series compare fairly."""
    tables = Tables(spark, data_dir)
    totals = estimate_annual_totals(
        get_positive_traffic_days(tables.validations, year), year
    )
    return rank_stations(
        compute_station_scores(tables.stop_areas, tables.accessibility).join(
            totals, STATION
        )
    )


def estimate_annual_totals(observed: DataFrame, year: int) -> DataFrame:
    """Return each station's observed day count and traffic, and an annual total that is never below that traffic."""
    observed_totals = observed.groupBy(STATION).agg(
        F.count("*").alias("counted_days"), F.sum("traffic").alias("counted_traffic")
    )
    imputed_totals = (
        estimate_missing_days(observed, year)
        .groupBy(STATION)
        .agg(F.sum("estimated").alias("estimated"))
    )
    annual_total = F.col("counted_traffic") + F.coalesce("estimated", F.lit(0.0))
    return (
        observed_totals.join(imputed_totals, STATION, "left")
        .withColumn(TOTAL, annual_total)
        .drop("estimated")
    )


def estimate_missing_days(
    observed: DataFrame, year: int, min_days: int = 1
) -> DataFrame:
    """Return ``estimated`` traffic for each missing day, for stations with at least ``min_days`` observed days.

    The estimate combines the station's weekly baseline, the network-wide day effect and the station's shrunk
    median residual for that month. The fewer observations a weekday has, the more its baseline is shrunk
    towards the network's weekly profile.
    """
    model = decompose(observed, min_days)
    stations = model.days.groupBy(STATION).agg(
        weekly_baseline().alias("week"),
        F.array(
            *(F.count_if(F.col("weekday") == weekday) for weekday in WEEKDAYS)
        ).alias("seen"),
        F.array(*map(_monthly_drift, range(1, 13))).alias("drifts"),
        F.collect_list(DAY).alias("known_days"),
    )
    stations = _with_shrunk_weekly_baseline(materialize(stations))
    missing_dates = F.array_except(
        date_sequence(date(year, 1, 1), date(year, 12, 31)), "known_days"
    )
    missing = with_day_effects(
        stations.withColumn(DAY, F.explode(missing_dates)), model.day_effects
    )
    log_level = (
        F.get("week", F.weekday(DAY))
        + F.col("day_effect")
        + F.element_at("drifts", F.month(DAY))
    )
    return missing.select(
        STATION, DAY, log_level_to_traffic(log_level).alias("estimated")
    )


def _with_shrunk_weekly_baseline(stations: DataFrame) -> DataFrame:
    baseline = F.col("week")
    day_counts = F.col("seen")
    # The network profile is each weekday's mean offset from Monday, weighted by each station's full weeks of data.
    full_weeks = F.array_min(day_counts)
    offsets = stations.agg(
        *(
            F.try_divide(
                F.sum(full_weeks * (baseline[day] - baseline[0])), F.sum(full_weeks)
            )
            for day in WEEKDAYS
        )
    )
    offsets = [offset or 0.0 for offset in offsets.first()]
    monday_level = sum(
        day_counts[day] * (baseline[day] - offsets[day]) for day in WEEKDAYS
    ) / F.size("known_days")

    def shrink_baseline(day: int) -> Column:
        weight = day_counts[day] / (day_counts[day] + WEEKDAY_PRIOR_DAYS)
        return weight * baseline[day] + (1 - weight) * (F.col("monday") + offsets[day])

    return stations.withColumn("monday", monday_level).withColumn(
        "week", F.array(*map(shrink_baseline, WEEKDAYS))
    )


def _monthly_drift(month: int) -> Column:
    residual = F.when(F.month(DAY) == month, F.col("residual"))
    weight = F.count(residual) / (F.count(residual) + MONTH_PRIOR_DAYS)
    return F.coalesce(F.median(residual) * weight, F.lit(0.0))
