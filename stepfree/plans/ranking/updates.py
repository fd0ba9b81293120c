"""Maintain stored rankings: backfill yearly rankings and apply new accessibility ratings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepfree.defaults import FIRST_YEAR, LAST_YEAR, YEAR
from stepfree.functions.numbers import total
from stepfree.functions.text import first_matching_label
from stepfree.operators.joins import lookup_join
from stepfree.operators.ordering import number_rows_within
from stepfree.plans.layers.gold import GOLD_SCHEMA
from stepfree.plans.priority import (
    GOLD_COLUMNS,
    RANK,
    STATION_GRAIN,
    TOTAL,
    first_counts,
    priority_order,
    rank_stations,
    compute_station_totals,
)
from stepfree.plans.terms import (
    COUNT,
    SCORE,
    STATION,
    filter_by_file_year,
    cast_validations,
    with_file_year,
    select_worst_areas,
)
from stepfree.sources import exports
from stepfree.sources.tables import Tables
from stepfree.storage.lake import Lake
from stepfree.storage.scratch import materialize
from stepfree.storage.writers import (
    read_or_empty,
    replace_slice,
    replace_named_partitions,
)


def ranking_by_year(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Backfill one gold ranking per year and return each station's year-over-year rank change.

    All years use the current stop areas and ratings. Partitions outside the year range are left unchanged.
    """
    tables = Tables(spark, data_dir)
    lake = Lake.at(spark, lake_dir)
    years = range(first_year, last_year + 1)
    rankings = rank_by_year(
        tables.validations,
        select_worst_areas(tables.stop_areas, tables.accessibility),
        years,
    )
    replace_named_partitions(rankings, lake.rankings, "data_year", years)

    stored = read_or_empty(spark, lake.rankings, f"{GOLD_SCHEMA}, data_year bigint")
    prev_year_window = (
        Window.partitionBy(STATION).orderBy("data_year").rangeBetween(-1, -1)
    )
    places_gained = (F.first(RANK).over(prev_year_window) - F.col(RANK)).alias(
        "places_gained"
    )
    return stored.select(
        "data_year", STATION, SCORE, TOTAL, RANK, places_gained
    ).filter(F.col("data_year").isin(*years))


def rank_by_year(
    validations: DataFrame, worst_areas: DataFrame, years: range
) -> DataFrame:
    """Compute the gold ranking for each ``data_year``, shuffling the validations once for all years."""
    file_years = with_file_year(validations.select("source_file").distinct(), years)
    typed_validations = cast_validations(validations).select(
        "row_ord", "source_file", STATION, *STATION_GRAIN, COUNT
    )
    counts = first_counts(
        lookup_join(typed_validations, file_years, ["source_file"]),
        ["data_year", *STATION_GRAIN],
    )
    totals = counts.groupBy("data_year", STATION).agg(total(COUNT).alias(TOTAL))
    ranked = number_rows_within(
        totals.join(worst_areas, STATION), ["data_year"], priority_order(), RANK
    )
    return ranked.select(*GOLD_COLUMNS, "data_year")


def ranking_after_new_ratings(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None, year: int = YEAR
) -> DataFrame:
    """Refresh the gold table from the latest ratings export and report which stations entered, left or moved.

    The old ranking uses the bronze ratings and the new one uses the export; both share a single scan of the
    validations. The report doesn't depend on the existing gold data, so retries are idempotent. If there is no
    snapshot, the ranking is unchanged and existing gold data is not overwritten.
    """
    tables = Tables(spark, data_dir)
    gold = Lake.at(spark, lake_dir).gold(year)
    totals = materialize(
        compute_station_totals(
            cast_validations(filter_by_file_year(tables.validations, year))
        )
    )

    def build_ranking(ratings: DataFrame) -> DataFrame:
        return rank_stations(
            totals.join(select_worst_areas(tables.stop_areas, ratings), STATION)
        ).select(*GOLD_COLUMNS)

    has_export = not exports.filter_pages_by_dataset(
        tables.json_exports, exports.ACCESSIBILITY
    ).isEmpty()
    old_ranking = build_ranking(tables.accessibility)
    new_ranking = (
        build_ranking(get_latest_ratings(tables.json_exports))
        if has_export
        else old_ranking
    )
    if has_export or not gold.exists(spark):
        replace_slice(new_ranking, gold)
    return compare_rankings(old_ranking, new_ranking)


def get_latest_ratings(pages: DataFrame) -> DataFrame:
    """Return the records of the latest ratings snapshot, with the same columns as the bronze ratings."""
    records = exports.parse_typed_records(
        exports.get_latest_snapshot(pages, exports.ACCESSIBILITY), exports.ACCESSIBILITY
    )
    return records.select(
        F.struct(*exports.RECORD_ORDER).alias("row_ord"),
        *exports.FIELDS[exports.ACCESSIBILITY],
    )


def compare_rankings(old_ranking: DataFrame, new_ranking: DataFrame) -> DataFrame:
    """Return one row per station in either ranking, with its old and new score and rank and its ``movement``."""

    def prefix_columns(ranking: DataFrame, prefix: str) -> DataFrame:
        column_mapping = {
            TOTAL: f"{prefix}_total",
            SCORE: f"{prefix}_score",
            RANK: f"{prefix}_rank",
        }
        return ranking.select(STATION, *column_mapping).withColumnsRenamed(
            column_mapping
        )

    movement_conditions = {
        "entered": F.isnull("old_rank"),
        "left": F.isnull("new_rank"),
        "rescored": ~F.equal_null("old_score", "new_score"),
        "moved": F.col("old_rank") != F.col("new_rank"),
    }
    joined = prefix_columns(old_ranking, "old").join(
        prefix_columns(new_ranking, "new"), STATION, "full"
    )
    return joined.select(
        STATION,
        F.coalesce("new_total", "old_total").alias(TOTAL),
        *["old_score", "new_score", "old_rank", "new_rank"],
        first_matching_label(movement_conditions, "same").alias("movement"),
    )
