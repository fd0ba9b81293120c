"""Station priority ranking: least accessible first, then highest traffic. There is no composite score."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.defaults import INCLUDED_STOP_TYPES, YEAR
from stepfree.functions.numbers import total
from stepfree.operators.dedup import first_per_key
from stepfree.operators.joins import prefilter
from stepfree.operators.ordering import number_rows
from stepfree.plans.terms import (
    AREA_LABELS,
    CATEGORY,
    COUNT,
    SCORE,
    STATION,
    STOP,
    filter_by_file_year,
    cast_validations,
    select_worst_areas,
)
from stepfree.sources.tables import Tables
from stepfree.storage.scratch import materialize

TOTAL = "total_validations"
RANK = "rank_priorite"
GOLD_COLUMNS = [STATION, SCORE, "score_pmr_label", *AREA_LABELS, TOTAL, RANK]

# Deduplication keys within a station. The ranking keeps one count per day and ticket category, which drops
# traffic from the station's other stops; the stop grain preserves it.
STATION_GRAIN = ("jour", CATEGORY)
STOP_GRAIN = (*STATION_GRAIN, *STOP)


def first_counts(typed: DataFrame, grain: Sequence[str] = STATION_GRAIN) -> DataFrame:
    """Deduplicate by station and ``grain``, keeping the first row's ``row_ord`` and count, even a null count."""
    return first_per_key(
        typed.dropna(subset=STATION), [STATION, *grain], ["row_ord"], ["row_ord", COUNT]
    )


def compute_station_totals(
    typed: DataFrame, grain: Sequence[str] = STATION_GRAIN
) -> DataFrame:
    """Sum the deduplicated counts for each station."""
    return first_counts(typed, grain).groupBy(STATION).agg(total(COUNT).alias(TOTAL))


def compute_totals_by_grain(typed: DataFrame) -> DataFrame:
    """Compute each station's ``bronze_total`` over all rows, ``stop_total`` at stop grain and ``gold_total``.

    The grains are nested, so each is rolled up from the finer one and the input is scanned once.
    """
    first_count = F.min_by(COUNT, "row_ord").alias(COUNT)
    stop_totals = (
        typed.dropna(subset=STATION)
        .groupBy(STATION, *STOP_GRAIN)
        .agg(
            F.sum(COUNT).alias("bronze_total"),
            first_count,
            F.min("row_ord").alias("row_ord"),
        )
    )
    bronze_total = total("bronze_total").alias("bronze_total")
    daily_totals = stop_totals.groupBy(STATION, *STATION_GRAIN).agg(
        bronze_total, F.sum(COUNT).alias("stop_total"), first_count
    )
    return daily_totals.groupBy(STATION).agg(
        bronze_total,
        total("stop_total").alias("stop_total"),
        total(COUNT).alias("gold_total"),
    )


def priority_order(traffic_column: str = TOTAL) -> list[Column]:
    """Return the sort keys: score ascending, traffic descending (both with nulls last), then station id."""
    return [F.asc_nulls_last(SCORE), F.desc_nulls_last(traffic_column), F.asc(STATION)]


def rank_stations(
    stations: DataFrame, traffic_column: str = TOTAL, rank_column: str = RANK
) -> DataFrame:
    """Rank the stations 1..N in priority order."""
    return number_rows(stations, priority_order(traffic_column), rank_column)


def get_ranking_candidates(
    tables: Tables, year: int, kept_types: Sequence[str] = INCLUDED_STOP_TYPES
) -> DataFrame:
    """Return the lowest-rated area and the total for each rated station with validations in the year."""
    totals = compute_station_totals(
        cast_validations(filter_by_file_year(tables.validations, year))
    )
    return totals.join(
        select_worst_areas(tables.stop_areas, tables.accessibility, kept_types), STATION
    )


def with_totals(stations: DataFrame, validations: DataFrame) -> DataFrame:
    """Add totals to a small subset of stations, dropping those without rows. Other stations' rows aren't shuffled."""
    stations = materialize(stations)
    return stations.join(
        compute_station_totals(
            prefilter(cast_validations(validations), stations, [STATION])
        ),
        STATION,
    )


def priority_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    kept_types: Sequence[str] = INCLUDED_STOP_TYPES
) -> DataFrame:
    """Rank stations for accessibility works directly from bronze, without writing any tables.

    The result matches the gold layer. Counts and ratings are each aggregated to one row per station before
    the join, which avoids the silver layer's fan-out.
    """
    return rank_stations(
        get_ranking_candidates(Tables(spark, data_dir), year, kept_types)
    ).select(*GOLD_COLUMNS)
