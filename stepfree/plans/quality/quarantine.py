"""Data quality checks that split bronze validations into accepted and quarantined rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.defaults import FIRST_YEAR, LAST_YEAR
from stepfree.functions.dates import in_years, parse_day
from stepfree.functions.numbers import parse_number
from stepfree.functions.text import concat_matching_labels
from stepfree.operators.joins import sparse_left_join
from stepfree.operators.sizing import limit_task_size
from stepfree.plans.quality.duplicates import MEASUREMENT_KEY
from stepfree.plans.terms import (
    COUNT,
    DAY,
    STATION,
    STOP,
    get_dated_validations,
    parse_station_id,
)
from stepfree.sources.tables import Tables
from stepfree.storage.lake import Lake, TablePartition
from stepfree.storage.writers import WriteReport, replace_named_partitions

ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def quarantine_validations(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Write valid rows with typed columns, quarantine the rest, and return the latter with their failed checks."""
    lake = Lake.at(spark, lake_dir)
    write_accepted_and_quarantined(
        Tables(spark, data_dir).read_all_columns("validations"),
        lake,
        range(first_year, last_year + 1),
    )
    return read_quarantined(spark, lake).select(
        "row_ord", "source_file", "jour", COUNT, "problems"
    )


def apply_quality_checks(validations: DataFrame, years: range) -> DataFrame:
    """Add the parsed day, ``station`` and ``entries`` columns, and list each row's failed checks in ``problems``.

    All input rows and their raw values are preserved.
    """
    typed_validations = validations.withColumns(
        {
            DAY: parse_day(F.col("jour")),
            "station": parse_station_id(validations, STATION),
            "entries": parse_number(F.col(COUNT)),
        }
    )
    # Join back only the duplicate keys, which avoids a shuffle for nearly all other rows.
    duplicate_keys = (
        get_dated_validations(validations.dropna(subset=STOP))
        .groupBy(*MEASUREMENT_KEY)
        .agg(F.min("row_ord").alias("_first_ord"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    failure_conditions = {
        "no_station": F.isnull("station"),
        "no_day": F.isnull(DAY),
        "out_of_scope": ~in_years(DAY, years),
        "no_count": F.isnull("entries"),
        "not_positive": F.col("entries") <= 0,
        "repeat": F.col("row_ord") > F.col("_first_ord"),
    }
    joined = sparse_left_join(
        typed_validations, duplicate_keys.drop("copies"), MEASUREMENT_KEY
    )
    return joined.withColumn(
        "problems", concat_matching_labels(failure_conditions)
    ).drop("_first_ord")


def write_accepted_and_quarantined(
    validations: DataFrame, lake: Lake, years: range
) -> WriteReport:
    """Overwrite both partitions in a single write, so that each validation is in exactly one of them."""
    status = F.when(F.col("problems") == "", ACCEPTED).otherwise(QUARANTINED)
    target = _output_partition(lake, ACCEPTED)
    with limit_task_size(validations):
        checked_validations = apply_quality_checks(validations, years).withColumn(
            target.column, status
        )
        return replace_named_partitions(
            checked_validations, target.table, target.column, [ACCEPTED, QUARANTINED]
        )


def read_accepted(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the accepted validations, with the station as a bigint, the count as a double and the day as a date."""
    accepted = _output_partition(lake, ACCEPTED).read(spark)
    return accepted.drop(STATION, COUNT, "problems").withColumnsRenamed(
        {"station": STATION, "entries": COUNT}
    )


def read_quarantined(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the quarantined validations, with their raw values and their failed checks in ``problems``."""
    return (
        _output_partition(lake, QUARANTINED).read(spark).drop(DAY, "station", "entries")
    )


def _output_partition(lake: Lake, status: str) -> TablePartition:
    return TablePartition(
        lake.path("silver", "screened_validations"), "verdict", status
    )
