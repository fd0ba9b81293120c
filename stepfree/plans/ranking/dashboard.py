"""Summary tables per town, filter and map cell, small enough for a dashboard to load in full."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.defaults import YEAR
from stepfree.operators.dedup import top_per_key
from stepfree.operators.grid import CELL_COLUMNS, cell_coordinates
from stepfree.operators.joins import null_safe_join
from stepfree.plans.priority import (
    RANK,
    TOTAL,
    priority_ranking,
    rank_stations,
    get_ranking_candidates,
)
from stepfree.plans.terms import POSITION, SCORE, STATION
from stepfree.sources.tables import Tables

FILTER_COLUMNS = ["zdatown", "zdatype", SCORE]
CELL_SIZES_M = (2000, 8000, 32000)


def town_top_stations(
    spark: SparkSession, data_dir: str, *, year: int = YEAR, per_town: int = 3
) -> DataFrame:
    """Return the highest-priority stations in each town."""
    return get_top_stations_per_town(
        priority_ranking(spark, data_dir, year=year), per_town
    )


def get_top_stations_per_town(ranking: DataFrame, per_town: int) -> DataFrame:
    """Return each town's top-ranked stations and total station count. Stations with a null town form one group."""
    station_counts = ranking.groupBy("zdatown").agg(F.count("*").alias("town_stations"))
    top_stations = null_safe_join(
        top_per_key(ranking, ["zdatown"], [RANK], per_town, "town_rank"),
        station_counts,
        ["zdatown"],
    )
    return top_stations.select(
        "zdatown", "town_rank", STATION, "zdaname", SCORE, TOTAL, RANK, "town_stations"
    )


def dashboard_totals(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Return station counts and traffic for every combination of the town, type and score filters."""
    return build_filter_cube(priority_ranking(spark, data_dir, year=year))


def build_filter_cube(ranking: DataFrame) -> DataFrame:
    """Aggregate the ranking into a cube over the filter columns.

    ``summed_over`` is the grouping id bitmask (4 = town, 2 = type, 1 = score), which distinguishes a
    rolled-up column from a null value.
    """
    cube = ranking.cube(*FILTER_COLUMNS).agg(
        F.grouping_id().cast("bigint").alias("summed_over"),
        F.count("*").alias("stations"),
        F.sum(TOTAL).alias(TOTAL),
        F.min(RANK).alias("best_rank"),
    )
    return cube.select("summed_over", *FILTER_COLUMNS, "stations", TOTAL, "best_rank")


def station_map_cells(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    cell_sizes_m: Sequence[int] = CELL_SIZES_M
) -> DataFrame:
    """Aggregate the ranking into square map cells at several zoom levels."""
    return aggregate_by_grid_cell(
        rank_stations(get_ranking_candidates(Tables(spark, data_dir), year)),
        cell_sizes_m,
    )


def aggregate_by_grid_cell(
    ranking: DataFrame, cell_sizes_m: Sequence[int] = CELL_SIZES_M
) -> DataFrame:
    """Return one row per cell size and non-empty grid cell.

    ``ranking`` must include the coordinate columns. Stations with null coordinates are dropped.
    """
    return (
        ranking.dropna(subset=POSITION)
        .withColumn(
            "cell_size_m", F.explode(F.lit(list(cell_sizes_m)).cast("array<bigint>"))
        )
        .withColumns(cell_coordinates(F.col("cell_size_m")))
        .groupBy("cell_size_m", *CELL_COLUMNS)
        .agg(
            F.count("*").alias("stations"),
            F.sum(TOTAL).alias(TOTAL),
            F.min(SCORE).alias("worst_score"),
            F.min(RANK).alias("best_rank"),
            F.min_by(STATION, RANK).alias("top_id_zdc"),
        )
    )
