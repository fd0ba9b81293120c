"""Rankings based on alternative traffic metrics, to show how sensitive the priorities are to the metric."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.defaults import YEAR
from stepfree.functions.dates import parse_day
from stepfree.functions.numbers import total
from stepfree.operators.fronts import pareto_fronts
from stepfree.operators.joins import lookup_join
from stepfree.operators.ordering import number_rows_within
from stepfree.plans.priority import (
    RANK,
    STATION_GRAIN,
    TOTAL,
    first_counts,
    priority_order,
    rank_stations,
    get_ranking_candidates,
    compute_totals_by_grain,
)
from stepfree.plans.terms import (
    CATEGORY,
    COUNT,
    DAY,
    SCORE,
    STATION,
    STOP,
    filter_by_file_year,
    compute_station_scores,
    cast_validations,
)
from stepfree.plans.traffic.identity import get_current_stations
from stepfree.sources.tables import Tables


def ranking_by_stop_grain(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Rank stations by the traffic of all their stops and report the rank change from the gold ranking."""
    tables = Tables(spark, data_dir)
    return rank_at_stop_grain(
        filter_by_file_year(tables.validations, year), _read_station_scores(tables)
    )


def rank_at_stop_grain(validations: DataFrame, scores: DataFrame) -> DataFrame:
    """Rank stations by counts deduplicated per day, category and stop, with ``gold_rank`` for comparison."""
    totals = compute_totals_by_grain(cast_validations(validations))
    stations = totals.join(scores, STATION).select(
        STATION, SCORE, F.col("stop_total").alias(TOTAL), "gold_total"
    )
    ranked = rank_stations(rank_stations(stations), "gold_total", "gold_rank").drop(
        "gold_total"
    )
    return ranked.withColumn("places_gained", F.col("gold_rank") - F.col(RANK))


def ranking_by_daily_mean(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Rank stations by mean daily traffic, so that closures and data gaps don't lower their priority."""
    tables = Tables(spark, data_dir)
    return rank_on_daily_mean(tables.validations, _read_station_scores(tables), year)


def rank_on_daily_mean(
    validations: DataFrame, scores: DataFrame, year: int
) -> DataFrame:
    """Rank stations by mean traffic over the days in ``year`` that have a count, with ``gold_rank`` for comparison."""
    counts = first_counts(cast_validations(filter_by_file_year(validations, year)))
    daily_traffic = counts.groupBy(STATION, parse_day(F.col("jour")).alias(DAY)).agg(
        F.sum(COUNT).alias("traffic")
    )
    traffic_in_year = F.when(F.year(DAY) == year, F.col("traffic"))
    stations = daily_traffic.groupBy(STATION).agg(
        F.count(traffic_in_year).alias("counted_days"),
        F.avg(traffic_in_year).alias("daily_mean"),
        total("traffic").alias(TOTAL),
    )
    ranked = rank_stations(
        rank_stations(stations.join(scores, STATION), "daily_mean"), TOTAL, "gold_rank"
    )
    return ranked.select(
        STATION, SCORE, "counted_days", "daily_mean", RANK, "gold_rank"
    )


def ranking_by_ticket_category(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Rank stations within each ticket category, to show the priorities for seniors or disabled travellers."""
    tables = Tables(spark, data_dir)
    return rank_by_category(
        filter_by_file_year(tables.validations, year), _read_station_scores(tables)
    )


def rank_by_category(validations: DataFrame, scores: DataFrame) -> DataFrame:
    """Rank the stations present in each category. A station's category totals sum to its gold total."""
    totals = (
        first_counts(cast_validations(validations))
        .groupBy(CATEGORY, STATION)
        .agg(total(COUNT).alias(TOTAL))
    )
    stations = totals.join(scores, STATION).select(CATEGORY, STATION, SCORE, TOTAL)
    return number_rows_within(stations, [CATEGORY], priority_order(), RANK)


def ranking_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap historical station ids to current ids and rank stations by their traffic across all years."""
    tables = Tables(spark, data_dir)
    return rank_with_current_station_ids(
        tables.validations, _read_station_scores(tables)
    )


def rank_with_current_station_ids(
    validations: DataFrame, scores: DataFrame
) -> DataFrame:
    """Rank stations after remapping each row to its stop's current station; ``moved_rows`` counts changed rows."""
    typed_validations = cast_validations(validations)
    counts = typed_validations.select("row_ord", STATION, *STOP, *STATION_GRAIN, COUNT)
    resolved_station = F.coalesce("current_station", STATION)
    totals = (
        lookup_join(counts, get_current_stations(typed_validations), STOP, "left")
        .withColumns(
            {
                "has_moved": ~resolved_station.eqNullSafe(F.col(STATION)),
                STATION: resolved_station,
            }
        )
        .groupBy(STATION, *STATION_GRAIN)
        .agg(
            F.min_by(COUNT, "row_ord").alias(COUNT),
            F.count_if("has_moved").alias("moved"),
        )
        .groupBy(STATION)
        .agg(total(COUNT).alias(TOTAL), F.sum("moved").alias("moved_rows"))
    )
    return rank_stations(
        totals.join(scores, STATION).select(STATION, SCORE, TOTAL, "moved_rows")
    )


def priority_fronts(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Assign scored stations to Pareto fronts by accessibility and traffic, most urgent first.

    Front 1 contains the non-dominated stations: no other is more urgent on one metric and at least as urgent on
    the other. Each subsequent front is the non-dominated set of the remaining stations.
    """
    stations = get_ranking_candidates(Tables(spark, data_dir), year).select(
        STATION, SCORE, TOTAL
    )
    return pareto_fronts(stations.dropna(subset=SCORE), SCORE, TOTAL, "front_no")


def _read_station_scores(tables: Tables) -> DataFrame:
    return compute_station_scores(tables.stop_areas, tables.accessibility)
