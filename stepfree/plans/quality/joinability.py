"""Audits of row loss and fan-out in the silver layer's joins.

Each audit aggregates the validations before joining them, so it never materializes the fan-out that it measures.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.defaults import INCLUDED_STOP_TYPES, YEAR
from stepfree.functions.numbers import percentage, total
from stepfree.functions.text import first_matching_label
from stepfree.operators.joins import lookup_join
from stepfree.plans.priority import compute_totals_by_grain
from stepfree.plans.terms import (
    COUNT,
    STATION,
    STOP,
    area_id,
    is_eligible_area,
    get_known_stations,
    filter_by_file_year,
    cast_stop_areas,
    cast_validations,
    with_rating_stats,
)
from stepfree.sources.tables import Tables
from stepfree.storage.scratch import materialize


def compute_station_join_coverage(
    stop_areas: DataFrame,
    accessibility: DataFrame,
    included_types: Sequence[str] = INCLUDED_STOP_TYPES,
) -> DataFrame:
    """Flag whether each station in the bridge table has an eligible area and whether it has a rating.

    ``fan_out`` is the number of ratings across the station's eligible areas.
    """
    areas = with_rating_stats(
        cast_stop_areas(stop_areas).dropna(subset=STATION), accessibility
    )
    return areas.groupBy(STATION).agg(
        F.lit(True).alias("in_stop_areas"),
        F.bool_or(is_eligible_area(included_types)).alias("has_kept_area"),
        F.bool_or(F.col("ratings") > 0).alias("in_accessibility"),
        total(F.when(is_eligible_area(included_types), F.col("ratings"))).alias(
            "fan_out"
        ),
    )


def _distinct_validation_stations(validations: DataFrame) -> DataFrame:
    return (
        cast_validations(validations)
        .select(STATION)
        .dropna()
        .distinct()
        .withColumn("in_validations", F.lit(True))
    )


def unmatched_ratings(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """List the accessibility ratings excluded from silver, with the reason for each."""
    tables = Tables(spark, data_dir)
    return classify_unmatched_ratings(
        filter_by_file_year(tables.validations, year),
        tables.stop_areas,
        tables.accessibility,
    )


def classify_unmatched_ratings(
    validations: DataFrame,
    stop_areas: DataFrame,
    accessibility: DataFrame,
    included_types: Sequence[str] = INCLUDED_STOP_TYPES,
) -> DataFrame:
    """Return each rating missing from silver, labelled with the first step that drops it."""
    area_stats = (
        lookup_join(
            cast_stop_areas(stop_areas),
            _distinct_validation_stations(validations),
            [STATION],
            "left",
        )
        .groupBy(F.col("zdaid").alias("area_id"))
        .agg(
            F.count_if(is_eligible_area(included_types)).alias("kept"),
            F.count_if(
                is_eligible_area(included_types) & F.col("in_validations")
            ).alias("reporting"),
        )
    )
    drop_reasons = {
        "no_id": F.isnull("stop_point_id"),
        "unknown_area": F.isnull("kept"),
        "area_not_kept": F.col("kept") == 0,
        "no_traffic": F.col("reporting") == 0,
    }
    return (
        lookup_join(
            accessibility.withColumn("area_id", area_id()),
            area_stats,
            ["area_id"],
            "left",
        )
        .select(
            "row_ord",
            "stop_point_id",
            "area_id",
            first_matching_label(drop_reasons).alias("reason"),
        )
        .dropna(subset="reason")
    )


def orphan_stations(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """List the station ids that have no match in the stop areas, with their traffic."""
    tables = Tables(spark, data_dir)
    return find_orphans(
        filter_by_file_year(tables.validations, year), tables.stop_areas
    )


def find_orphans(validations: DataFrame, stop_areas: DataFrame) -> DataFrame:
    """Return one row per unmatched station, plus one for the validations with a null station id."""
    stop_totals = materialize(
        cast_validations(validations)
        .groupBy(STATION, *STOP, "libelle_arret")
        .agg(
            F.count("*").alias("rows"),
            F.sum(COUNT).alias("entries"),
            F.min("row_ord").alias("first_ord"),
        )
    )
    return (
        lookup_join(stop_totals, get_known_stations(stop_areas), [STATION], "left_anti")
        .groupBy(STATION)
        .agg(
            F.min_by("libelle_arret", "first_ord").alias("libelle_arret"),
            F.sum("rows").alias("row_count"),
            F.count_distinct(*STOP).alias("stops"),
            total("entries").alias("total_count"),
        )
        .withColumn(
            "traffic_pct",
            percentage("total_count", stop_totals.agg(total("entries")).scalar()),
        )
    )


def station_key_overlap(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Report which of the three source tables contain each station."""
    tables = Tables(spark, data_dir)
    return compute_key_overlap(
        filter_by_file_year(tables.validations, year),
        compute_station_join_coverage(tables.stop_areas, tables.accessibility),
    )


def compute_key_overlap(validations: DataFrame, join_coverage: DataFrame) -> DataFrame:
    """Return presence flags for each station in the validations or in :func:`compute_station_join_coverage`."""
    return (
        _distinct_validation_stations(validations)
        .join(join_coverage.drop("fan_out"), STATION, "full")
        .fillna(False)
    )


def join_loss_funnel(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Report the validation rows and traffic dropped at each step from bronze to silver, and what remains."""
    tables = Tables(spark, data_dir)
    return compute_join_losses(
        filter_by_file_year(tables.validations, year),
        compute_station_join_coverage(tables.stop_areas, tables.accessibility),
    )


def compute_join_losses(validations: DataFrame, join_coverage: DataFrame) -> DataFrame:
    """Return totals for all five join outcomes, including empty ones. Each validation is counted exactly once."""
    drop_reasons = {
        "no_station": F.isnull(STATION),
        "unknown_station": F.isnull("in_stop_areas"),
        "type_not_kept": ~F.col("has_kept_area"),
        "unrated": F.col("fan_out") == 0,
    }
    outcome_totals = materialize(
        cast_validations(validations)
        .groupBy(STATION)
        .agg(F.count("*").alias("rows"), F.sum(COUNT).alias("entries"))
        .join(join_coverage, STATION, "left")
        .groupBy(first_matching_label(drop_reasons, "in_silver").alias("outcome"))
        .agg(
            F.sum("rows").alias("row_count"),
            F.count(STATION).alias("stations"),
            total("entries").alias("total_count"),
        )
    )
    pct_exprs = {
        "row_pct": percentage(
            "row_count", outcome_totals.agg(F.sum("row_count")).scalar()
        ),
        "traffic_pct": percentage(
            "total_count", outcome_totals.agg(F.sum("total_count")).scalar()
        ),
    }
    all_outcomes = validations.sparkSession.tvf.explode(
        F.lit([*drop_reasons, "in_silver"])
    ).toDF("outcome")
    return (
        all_outcomes.join(outcome_totals, "outcome", "left")
        .fillna(0)
        .withColumns(pct_exprs)
    )


def fan_out_audit(spark: SparkSession, data_dir: str, *, year: int = YEAR) -> DataFrame:
    """Reconcile each ranked station's traffic, which silver's fan-out inflates and gold's deduplication undercounts."""
    tables = Tables(spark, data_dir)
    return reconcile_layers(
        filter_by_file_year(tables.validations, year),
        compute_station_join_coverage(tables.stop_areas, tables.accessibility),
    )


def reconcile_layers(validations: DataFrame, join_coverage: DataFrame) -> DataFrame:
    """Return each station's total per layer. ``discarded`` is the traffic from additional stops that gold drops."""
    totals = compute_totals_by_grain(cast_validations(validations))
    return totals.join(join_coverage.filter(F.col("fan_out") > 0), STATION).select(
        STATION,
        "fan_out",
        "bronze_total",
        (F.col("fan_out") * F.col("bronze_total")).alias("silver_total"),
        "gold_total",
        "stop_total",
        (F.col("stop_total") - F.col("gold_total")).alias("discarded"),
    )
