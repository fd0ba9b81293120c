"""Renovation planning reports: areas to renovate, traffic covered, and stations that still need a rating."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.defaults import YEAR
from stepfree.functions.numbers import percentage
from stepfree.operators.dedup import first_per_key
from stepfree.operators.joins import lookup_join
from stepfree.operators.ordering import number_rows, running_total
from stepfree.plans.priority import RANK, TOTAL, priority_ranking, with_totals
from stepfree.plans.terms import (
    AREA_LABELS,
    SCORE,
    STATION,
    filter_eligible_areas,
    filter_by_file_year,
    with_rating_stats,
)
from stepfree.sources.tables import Tables
from stepfree.storage.scratch import materialize


def renovation_coverage_curve(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Show how much traffic benefits when the stations are renovated in priority order."""
    return compute_coverage_curve(priority_ranking(spark, data_dir, year=year))


def compute_coverage_curve(ranking: DataFrame) -> DataFrame:
    """Compute the cumulative share of traffic in rank order, network-wide and within each score band."""
    base_columns = [RANK, STATION, SCORE, TOTAL]
    network_totals = running_total(
        ranking.select(*base_columns),
        TOTAL,
        [RANK],
        running="cumulative_validations",
        overall="network",
    )
    band_totals = running_total(
        network_totals,
        TOTAL,
        [RANK],
        running="band_so_far",
        overall="band",
        within=[SCORE],
    )
    return band_totals.select(
        *base_columns,
        "cumulative_validations",
        percentage("cumulative_validations", "network").alias("cumulative_pct"),
        percentage("band_so_far", "band").alias("band_pct"),
    )


def blocking_areas(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """List the stop areas that limit each station's score, and the next lowest level once they are renovated."""
    tables = Tables(spark, data_dir)
    ranking = priority_ranking(spark, data_dir, year=year)
    return list_areas_to_renovate(
        ranking, filter_eligible_areas(tables.stop_areas), tables.accessibility
    )


def list_areas_to_renovate(
    ranking: DataFrame, eligible_areas: DataFrame, accessibility: DataFrame
) -> DataFrame:
    """Return each ranked station's areas whose level equals its score. ``next_score`` is the next lowest area level."""
    unique_areas = materialize(
        first_per_key(eligible_areas, [STATION, "zdaid"], ["row_ord"], ["zdaname"])
    )
    areas = lookup_join(
        with_rating_stats(unique_areas, accessibility),
        ranking.select(STATION, SCORE, RANK),
        [STATION],
    )
    level = F.col("lowest_level")
    is_blocking = level == F.col(SCORE)
    station_summary = areas.groupBy(STATION).agg(
        F.count_if(is_blocking).alias("areas_to_fix"),
        F.min(F.when(~is_blocking, level)).alias("next_score"),
    )
    blocking = areas.filter(is_blocking).select(
        STATION, "zdaid", "zdaname", SCORE, RANK
    )
    return lookup_join(blocking, station_summary, [STATION])


def unrated_busy_stations(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """List the rail stations that have traffic but no score, busiest first, to prioritize them for rating."""
    tables = Tables(spark, data_dir)
    return build_rating_backlog(
        filter_by_file_year(tables.validations, year),
        filter_eligible_areas(tables.stop_areas),
        tables.accessibility,
    )


def build_rating_backlog(
    validations: DataFrame, eligible_areas: DataFrame, accessibility: DataFrame
) -> DataFrame:
    """Return unscored stations with the labels of their first eligible area and the ``reason`` they have no score."""
    unscored = (
        with_rating_stats(eligible_areas, accessibility)
        .groupBy(STATION)
        .agg(
            *(F.min_by(column, "row_ord").alias(column) for column in AREA_LABELS),
            F.when(F.sum("ratings") == 0, "no_rating")
            .otherwise("null_level")
            .alias("reason"),
            F.min("lowest_level").alias(SCORE),
        )
        .filter(F.isnull(SCORE))
        .drop(SCORE)
    )
    return number_rows(
        with_totals(unscored, validations), [F.desc(TOTAL), STATION], "survey_rank"
    )
