"""Spatial analysis of stations. Each station uses the coordinates of its least accessible stop area."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.defaults import SEARCH_RADIUS_M, WORST_LEVEL, YEAR
from stepfree.operators.coverage import greedy_cover
from stepfree.operators.grid import with_spatial_component
from stepfree.operators.joins import lookup_join
from stepfree.operators.pyramid import find_nearest_higher_grade
from stepfree.plans.priority import TOTAL, with_totals
from stepfree.plans.terms import (
    POSITION,
    SCORE,
    STATION,
    filter_by_file_year,
    select_worst_areas,
)
from stepfree.sources.tables import Tables


def nearest_better_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's nearest more accessible neighbour, to show where travellers have no alternative."""
    tables = Tables(spark, data_dir)
    return find_alternatives(
        select_worst_areas(tables.stop_areas, tables.accessibility)
    )


def find_alternatives(stations: DataFrame) -> DataFrame:
    """Return each station's nearest higher-scoring neighbour, or null if no station scores higher.

    Stations without a score or coordinates are dropped.
    """
    nearest = find_nearest_higher_grade(
        stations.select(STATION, SCORE, *POSITION).dropna(), STATION, SCORE
    )
    return nearest.drop(*POSITION).withColumnsRenamed(
        {"nearest_key": "better_id_zdc", "nearest_grade": "better_score"}
    )


def inaccessible_zones(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    reach_m: int = SEARCH_RADIUS_M
) -> DataFrame:
    """Cluster neighbouring least-accessible stations into zones that can be renovated as one programme."""
    return cluster_into_zones(
        _get_least_accessible_stations(Tables(spark, data_dir), year), reach_m
    )


def cluster_into_zones(
    stations: DataFrame, reach_m: int = SEARCH_RADIUS_M
) -> DataFrame:
    """Return each station with its zone's id, station count and traffic.

    A zone is a connected component of nearby stations, identified by its minimum station id.
    """
    clustered_stations = with_spatial_component(stations, STATION, reach_m)
    zone_stats = clustered_stations.groupBy("component").agg(
        F.min(STATION).alias("zone_id"),
        F.count("*").alias("zone_stations"),
        F.sum(TOTAL).alias("zone_validations"),
    )
    return lookup_join(
        clustered_stations.select(STATION, "component"), zone_stats, ["component"]
    ).drop("component")


def greedy_renovation_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    reach_m: int = SEARCH_RADIUS_M,
    renovations: int = 20
) -> DataFrame:
    """Greedily select the station renovations that cover the most traffic within ``reach_m`` metres."""
    return plan_renovations(
        _get_least_accessible_stations(Tables(spark, data_dir), year),
        reach_m,
        renovations,
    )


def plan_renovations(stations: DataFrame, reach_m: int, renovations: int) -> DataFrame:
    """Return one row per selected renovation.

    A renovation covers all stations within ``reach_m`` metres. Each covered station is counted only once.
    """
    plan = greedy_cover(stations, STATION, TOTAL, reach_m, renovations)
    return plan.withColumnsRenamed(
        {"pick_no": "round_no", "newly_covered": "newly_served"}
    )


def _get_least_accessible_stations(tables: Tables, year: int) -> DataFrame:
    """Return the ranked stations at the worst accessibility level that have coordinates, with their total traffic."""
    least_accessible = select_worst_areas(
        tables.stop_areas, tables.accessibility
    ).filter(F.col(SCORE) == WORST_LEVEL)
    return with_totals(
        least_accessible.select(STATION, *POSITION).dropna(),
        filter_by_file_year(tables.validations, year),
    )
