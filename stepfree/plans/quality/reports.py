"""Data quality metrics, stored per run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.defaults import FIRST_YEAR, LAST_YEAR
from stepfree.functions.numbers import percentage
from stepfree.plans.terms import (
    COUNT,
    DAY,
    STATION,
    build_year_spine,
    get_known_stations,
    cast_validations,
    with_file_year,
)
from stepfree.sources.tables import Tables
from stepfree.storage.lake import Lake
from stepfree.storage.writers import read_or_empty, replace_named_partitions

REPORT_SCHEMA = "check_name string, row_count bigint, row_pct double, run_id string"


def store_quality_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Audit each year as a separate run, write the results, and return all stored reports.

    The ``run_id`` is the year. Rerunning a year overwrites only that year's partition.
    """
    tables = Tables(spark, data_dir)
    history_table = Lake.at(spark, lake_dir).quality_report("yearly")
    years = range(first_year, last_year + 1)
    replace_named_partitions(
        audit_years(tables.validations, tables.stop_areas, years),
        history_table,
        "run_id",
        [*map(str, years)],
    )
    return read_or_empty(spark, history_table, REPORT_SCHEMA).select(
        "run_id", "check_name", "row_count", "row_pct"
    )


def audit_years(
    validations: DataFrame, stop_areas: DataFrame, years: range
) -> DataFrame:
    """Run five checks per year, including years with no rows, in a single pass over the validations."""
    file_station_counts = (
        cast_validations(validations)
        .groupBy("source_file", STATION)
        .agg(
            F.count("*").alias("rows"),
            F.count(COUNT).alias("counted"),
            F.count(DAY).alias("dated"),
        )
        .join(get_known_stations(stop_areas), STATION, "left")
    )
    row_count = F.col("rows")
    checks = {
        "rows": row_count,
        "missing_counts": row_count - F.col("counted"),
        "missing_days": row_count - F.col("dated"),
        "no_station": F.when(F.isnull(STATION), row_count),
        "orphan_rows": F.when(F.isnull("is_known"), row_count),
    }
    agg_exprs = [F.sum(expr).alias(name) for name, expr in checks.items()]
    return (
        build_year_spine(validations.sparkSession, years)
        .join(
            with_file_year(file_station_counts, years)
            .groupBy("data_year")
            .agg(*agg_exprs),
            "data_year",
            "left",
        )
        .fillna(0)
        .unpivot(
            ["data_year", row_count.alias("all_rows")],
            list(checks),
            "check_name",
            "row_count",
        )
        .select(
            F.col("data_year").cast("string").alias("run_id"),
            "check_name",
            "row_count",
            percentage("row_count", "all_rows").alias("row_pct"),
        )
    )
