"""Domain definitions for the bronze columns, shared by all jobs.

- A **station** is a whole interchange, and the unit that is ranked. Its id is ``id_zdc``.
- A **stop** is a (network code, stop code) pair at which entries are counted.
- A **stop area** is a platform or entrance of a station. It is **eligible** if its type is a rail type.
- A **rated area** is an eligible area joined to one of its accessibility ratings.
- A station's **worst area** is its rated area with the lowest level, and that level is its **score**.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stepfree.defaults import INCLUDED_STOP_TYPES
from stepfree.functions.dates import in_years, parse_day, years_in_name
from stepfree.functions.numbers import parse_number, parse_whole_number, whole_number
from stepfree.functions.text import last_token
from stepfree.operators.dedup import first_per_key, nulls_last
from stepfree.operators.joins import lookup_join
from stepfree.sources.tables import YEARS

STATION = "id_zdc"
STOP = ["code_stif_res", "code_stif_arret"]
DAY = "traffic_day"
CATEGORY = "categorie_titre"
COUNT = "nb_vald"
LEVEL = "accessibility_level_id"
LEVEL_NAME = "accessibility_level_name"
SCORE = "score_pmr"
SCORE_COLUMN_MAPPING = {LEVEL: SCORE, LEVEL_NAME: "score_pmr_label"}
AREA_LABELS = ["zdaname", "zdatown", "zdatype"]
POSITION = ["x_m", "y_m"]

# Validations are ordered by file load time, then by row position in the table.
ARRIVAL_ORDER = ["loaded_at", "row_ord"]


def parse_station_id(df: DataFrame, column: str) -> Column:
    """Parse a station id from a string or numeric column; return null if it is missing or malformed."""
    raw = F.col(column)
    return (
        parse_whole_number(raw)
        if _is_string_column(df, column)
        else whole_number(raw.cast("double"))
    )


def is_malformed_station(df: DataFrame, column: str) -> Column:
    """Check whether a value is present (not null, blank or NaN) but can't be parsed as a station id."""
    is_blank = (
        F.trim(column) == "" if _is_string_column(df, column) else F.isnan(column)
    )
    return F.isnotnull(column) & ~is_blank & parse_station_id(df, column).isNull()


def _is_string_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, StringType)


def is_valid_station() -> Column:
    """Check whether a typed validation has a positive station id, which excludes the placeholders 0 and -1."""
    return F.col(STATION) > 0


def area_id() -> Column:
    """Extract a rating's stop area id from the last token of its ``stop_point_id``."""
    return last_token("stop_point_id")


def matches_file_year(year: int) -> Column:
    """Check whether ``source_file`` contains the year, regardless of the row's own date."""
    return F.col("source_file").contains(str(year))


def filter_by_file_year(validations: DataFrame, year: int) -> DataFrame:
    """Filter to rows from the given year's files, with partition pruning if the table is partitioned by year."""
    if YEARS in validations.columns:
        validations = validations.filter(
            F.col(YEARS).cast("string").contains(str(year))
        ).drop(YEARS)
    return validations.filter(matches_file_year(year))


def with_file_year(df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Explode each row into one row per ``data_year`` in ``years`` that appears in its ``source_file``."""
    return df.withColumn(
        "data_year", F.explode(years_in_name(F.col("source_file"), years))
    ).dropna(subset="data_year")


def build_year_spine(spark: SparkSession, years: range) -> DataFrame:
    """Build one row per ``data_year``, for reports that must include years with no data."""
    return spark.range(years.start, years.stop, numPartitions=1).toDF("data_year")


def cast_validations(validations: DataFrame) -> DataFrame:
    """Cast the station id to bigint and the count to double, and add the day as a date column.

    Unparseable values become null; no rows are dropped.
    """
    return validations.withColumns(
        {
            STATION: parse_station_id(validations, STATION),
            COUNT: parse_number(F.col(COUNT)),
            DAY: parse_day(F.col("jour")),
        }
    )


def get_dated_validations(
    validations: DataFrame, years: Sequence[int] | None = None
) -> DataFrame:
    """Return typed validations with a non-null date, optionally restricted to ``years``."""
    # The explode blocks predicate pushdown, which would otherwise duplicate the parsing in every date filter.
    typed_validations = cast_validations(validations).withColumn(
        DAY, F.explode(F.array(DAY))
    )
    return typed_validations.filter(
        F.isnotnull(DAY) if years is None else in_years(DAY, years)
    )


def cast_stop_areas(stop_areas: DataFrame) -> DataFrame:
    """Add the parsed station id to stop areas of all types."""
    return stop_areas.withColumn(STATION, parse_station_id(stop_areas, "zdcid"))


def get_known_stations(stop_areas: DataFrame) -> DataFrame:
    """Return the distinct stations that have a stop area of any type, flagged with ``is_known``."""
    return (
        cast_stop_areas(stop_areas)
        .select(STATION)
        .dropna()
        .distinct()
        .withColumn("is_known", F.lit(True))
    )


def is_eligible_area(stop_types: Sequence[str]) -> Column:
    """Check whether a row from :func:`cast_stop_areas` is an eligible area."""
    return (
        F.isnotnull(STATION)
        & F.isnotnull("zdatype")
        & F.col("zdatype").isin(*stop_types)
    )


def filter_eligible_areas(
    stop_areas: DataFrame, stop_types: Sequence[str] = INCLUDED_STOP_TYPES
) -> DataFrame:
    """Filter to stop areas that have a station id and a type in ``stop_types``."""
    return cast_stop_areas(stop_areas).filter(is_eligible_area(stop_types))


def with_rating_stats(areas: DataFrame, accessibility: DataFrame) -> DataFrame:
    """Add the number of ``ratings`` (0 if none) and their ``lowest_level`` for each row's ``zdaid``."""
    ratings_by_area = accessibility.groupBy(area_id().alias("zdaid"))
    rating_stats = ratings_by_area.agg(
        F.count("*").alias("ratings"), F.min(LEVEL).alias("lowest_level")
    )
    return lookup_join(areas, rating_stats, ["zdaid"], "left").fillna({"ratings": 0})


def join_area_ratings(
    stop_areas: DataFrame,
    accessibility: DataFrame,
    stop_types: Sequence[str] = INCLUDED_STOP_TYPES,
) -> DataFrame:
    """Join eligible areas to their ratings, keeping the source row positions as ``area_ord`` and ``rating_ord``."""
    areas = filter_eligible_areas(stop_areas, stop_types).select(
        STATION, F.col("row_ord").alias("area_ord"), "zdaid", *AREA_LABELS, *POSITION
    )
    ratings = accessibility.select(
        area_id().alias("zdaid"),
        F.col("row_ord").alias("rating_ord"),
        LEVEL,
        LEVEL_NAME,
    )
    return lookup_join(areas, ratings, ["zdaid"])


def compute_station_scores(
    stop_areas: DataFrame,
    accessibility: DataFrame,
    stop_types: Sequence[str] = INCLUDED_STOP_TYPES,
) -> DataFrame:
    """Compute the score of each station that has a rated area. The score may be null."""
    areas = with_rating_stats(
        filter_eligible_areas(stop_areas, stop_types), accessibility
    ).filter(F.col("ratings") > 0)
    return areas.groupBy(STATION).agg(F.min("lowest_level").alias(SCORE))


def select_worst_areas(
    stop_areas: DataFrame,
    accessibility: DataFrame,
    stop_types: Sequence[str] = INCLUDED_STOP_TYPES,
    keep: Sequence[str] = (*AREA_LABELS, *POSITION),
) -> DataFrame:
    """Return one row per station with a rated area: its score and the ``keep`` columns of its worst area."""
    # Only an area's lowest rating can be the worst, so deduplicate first to avoid a many-to-many join.
    area_ratings = accessibility.withColumn("stop_point_id", area_id())
    lowest_ratings = first_per_key(
        area_ratings,
        ["stop_point_id"],
        [*nulls_last(LEVEL), "row_ord"],
        ["row_ord", LEVEL, LEVEL_NAME],
    )
    rated_areas = join_area_ratings(stop_areas, lowest_ratings, stop_types)
    return first_per_key(
        rated_areas, [STATION], worst_area_order(), [*SCORE_COLUMN_MAPPING, *keep]
    ).withColumnsRenamed(SCORE_COLUMN_MAPPING)


def worst_area_order() -> list[Column | str]:
    """Return sort keys that put the lowest level first, breaking ties by area order, then rating order."""
    return [*nulls_last(LEVEL), "area_ord", "rating_ord"]
