"""Gold layer lineage: the source files and rows for each total, and the stop area and rating for each score."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.defaults import YEAR
from stepfree.functions.numbers import total
from stepfree.operators.dedup import first_per_key
from stepfree.operators.joins import lookup_join, measured
from stepfree.plans.priority import STATION_GRAIN
from stepfree.plans.terms import (
    COUNT,
    SCORE,
    STATION,
    filter_by_file_year,
    cast_validations,
    select_worst_areas,
)
from stepfree.sources.tables import Tables
from stepfree.storage.lake import Lake
from stepfree.storage.writers import replace_slice

SCORE_LINEAGE_COLUMNS = ["area_ord", "rating_ord"]


def trace_gold_lineage(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None, year: int = YEAR
) -> DataFrame:
    """Write row-level lineage for each ranked station's total, and return a summary by source file.

    The lineage table holds the station, file, ``row_ord`` and count of every bronze row used in gold. The summary
    has one row per ranked station and source file, even if none of that file's rows were used, and identifies the
    stop area and rating that determine the station's score. Rows with a malformed station id are skipped.
    """
    tables = Tables(spark, data_dir)
    lineage = Lake.at(spark, lake_dir).lineage(year)
    worst_areas = select_worst_areas(
        tables.stop_areas, tables.accessibility, keep=SCORE_LINEAGE_COLUMNS
    )
    scores = measured(worst_areas.select(STATION, *SCORE_LINEAGE_COLUMNS, SCORE))
    validations = cast_validations(
        filter_by_file_year(tables.validations, year)
    ).dropna(subset=STATION)

    deduplicated = first_per_key(
        validations,
        [STATION, *STATION_GRAIN],
        ["row_ord"],
        ["source_file", "row_ord", COUNT],
    )
    replace_slice(
        lookup_join(deduplicated.drop(*STATION_GRAIN), scores, [STATION], "left_semi"),
        lineage,
    )

    group_keys = [STATION, "source_file"]
    used_by_file = lineage.read(spark).groupBy(*group_keys)
    used_by_file = used_by_file.agg(
        F.count("*").alias("used_rows"),
        total(COUNT).alias("used_validations"),
        F.min("row_ord").alias("first_used_ord"),
        F.max("row_ord").alias("last_used_ord"),
    )
    bronze_counts = validations.groupBy(*group_keys).agg(
        F.count("*").alias("bronze_rows")
    )
    summary = bronze_counts.join(used_by_file, group_keys, "left").fillna(
        0, ["used_rows", "used_validations"]
    )
    return lookup_join(summary, scores, [STATION])
