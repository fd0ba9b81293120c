"""Silver layer: a year's typed validations, with one row per validation and rated stop area of its station."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.defaults import INCLUDED_STOP_TYPES, YEAR
from stepfree.errors import (
    raise_on_invalid_rows,
    raise_error_expr,
    reporting_rejections,
)
from stepfree.operators.joins import MeasuredTable, lookup_join, measured
from stepfree.operators.sizing import limit_task_size
from stepfree.plans.terms import (
    AREA_LABELS,
    CATEGORY,
    COUNT,
    DAY,
    LEVEL,
    LEVEL_NAME,
    STATION,
    STOP,
    is_malformed_station,
    matches_file_year,
    filter_by_file_year,
    join_area_ratings,
    cast_validations,
)
from stepfree.sources.tables import Tables
from stepfree.storage.lake import Lake
from stepfree.storage.writers import WriteReport, replace_slice

MALFORMED_STATION_MESSAGE = "Station ids are malformed"

SILVER_COLUMNS = [
    *["validation_ord", "area_ord", "rating_ord"],
    *["jour", *STOP, "libelle_arret", STATION, CATEGORY, COUNT],
    *["zdaid", "zdcid", *AREA_LABELS],
    *["stop_point_id", LEVEL, LEVEL_NAME],
]


def build_silver(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    year: int = YEAR,
    kept_types: Sequence[str] = INCLUDED_STOP_TYPES,
) -> DataFrame:
    """Clean a year's validations, join them to the accessibility ratings, and write them to the silver layer."""
    tables = Tables(spark, data_dir)
    lake = Lake.at(spark, lake_dir)
    validations = tables.read_all_columns("validations", year)
    stop_areas, accessibility = map(
        tables.read_all_columns, ("stop_areas", "accessibility")
    )
    write_silver(validations, stop_areas, accessibility, lake, year, kept_types)
    return lake.silver(year).read(spark).select(*SILVER_COLUMNS)


def write_silver(
    validations: DataFrame,
    stop_areas: DataFrame,
    accessibility: DataFrame,
    lake: Lake,
    year: int = YEAR,
    kept_types: Sequence[str] = INCLUDED_STOP_TYPES,
) -> WriteReport:
    """Overwrite the year's silver data. A malformed station id fails the job and leaves existing data intact."""
    rail_areas = stop_areas.filter(F.col("zdatype").isin(*kept_types))
    raise_on_invalid_rows(
        rail_areas.filter(is_malformed_station(rail_areas, "zdcid")),
        _format_violation("zdcid"),
        MALFORMED_STATION_MESSAGE,
    )
    area_lookup = materialize_area_lookup(
        join_area_ratings(stop_areas, accessibility, kept_types)
    )
    is_malformed = matches_file_year(year) & is_malformed_station(validations, STATION)
    validations = filter_by_file_year(validations, year)
    if not area_lookup.count:
        # Check eagerly: with an empty lookup table, Spark may skip scanning the validations.
        raise_on_invalid_rows(
            validations.filter(is_malformed),
            _format_violation(STATION),
            MALFORMED_STATION_MESSAGE,
        )

    # Embed the check in the join key, so the validations are scanned once and no filter can drop a row before it.
    join_key = F.when(
        is_malformed,
        raise_error_expr(_format_violation(STATION), MALFORMED_STATION_MESSAGE),
    ).otherwise(F.col(STATION))
    with limit_task_size(validations), reporting_rejections():
        return replace_slice(
            enrich_validations(validations.withColumn(STATION, join_key), area_lookup),
            lake.silver(year),
        )


def materialize_area_lookup(rated_areas: DataFrame) -> MeasuredTable:
    """Materialize the rated stop area columns needed for silver as a reusable lookup table."""
    return measured(
        rated_areas.select(
            STATION, "area_ord", "rating_ord", "zdaid", *AREA_LABELS, LEVEL, LEVEL_NAME
        )
    )


def enrich_validations(validations: DataFrame, area_lookup: MeasuredTable) -> DataFrame:
    """Join each validation to every rated stop area of its station.

    Rows are not deduplicated, so a count is repeated once per rated area. Extra input columns are appended
    after ``SILVER_COLUMNS``.
    """
    facts = (
        cast_validations(validations)
        .drop(DAY)
        .withColumnRenamed("row_ord", "validation_ord")
    )
    key_columns = {"zdcid": F.col(STATION), "stop_point_id": F.col("zdaid")}
    extra_columns = [
        f"`{name}`" for name in facts.columns if name not in SILVER_COLUMNS
    ]
    return (
        lookup_join(facts, area_lookup, [STATION])
        .withColumns(key_columns)
        .select(*SILVER_COLUMNS, *extra_columns)
    )


def _format_violation(column: str) -> Column:
    return F.format_string(
        f"{column} '%s' in row %d", F.col(column).cast("string"), "row_ord"
    )
