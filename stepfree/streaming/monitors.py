"""Streaming monitors for daily load quality and per-stop data freshness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.defaults import FIRST_YEAR, LAST_YEAR
from stepfree.functions.numbers import percentage
from stepfree.operators.joins import MeasuredTable, lookup_join, measured
from stepfree.plans.terms import (
    COUNT,
    DAY,
    STATION,
    STOP,
    get_dated_validations,
    get_known_stations,
    cast_validations,
)
from stepfree.sources.tables import Tables
from stepfree.storage.keyed import KeyedTable
from stepfree.storage.lake import Lake, TablePartition
from stepfree.storage.writers import read_or_empty, replace_slice
from stepfree.streaming.runner import process_available_batches

# Six months plus the publication delay. Rows older than this at load time count as late.
LATE_AFTER_DAYS = 210

STALE_AFTER_DAYS = 14

LOAD_METRICS = ("row_count", "orphan_rows", "missing_counts", "late_rows")
LOAD_METRICS_SCHEMA = ", ".join(
    ["load_date date", *(f"{name} bigint" for name in LOAD_METRICS)]
)
LAST_SEEN_SCHEMA = (
    f"code_stif_res string, code_stif_arret string, last_day date, {STATION} bigint"
)


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track join coverage, missing or invalid counts, and late rows per load date."""
    tables = Tables(spark, data_dir)
    lake = Lake.at(spark, lake_dir)
    known_stations = measured(get_known_stations(tables.stop_areas))
    # Key the metrics by batch ID so that a replayed batch overwrites its earlier results.
    batch_metrics = KeyedTable(
        lake.metadata("state", "loads"),
        f"{LOAD_METRICS_SCHEMA}, batch bigint",
        ["load_date", "batch"],
    )
    report_partition = TablePartition(
        lake.quality_report("loads"), "version", "current"
    )

    def update_report(batch_df: DataFrame, batch_id: int) -> None:
        batch_metrics.upsert(
            compute_load_metrics(batch_df, known_stations).withColumn(
                "batch", F.lit(batch_id).cast("bigint")
            )
        )
        daily_totals = (
            batch_metrics.read(batch_df.sparkSession)
            .groupBy("load_date")
            .agg(*(F.sum(name).alias(name) for name in LOAD_METRICS))
        )
        coverage = percentage(F.col("row_count") - F.col("orphan_rows"), "row_count")
        replace_slice(
            daily_totals.withColumn("coverage_pct", coverage), report_partition
        )

    validations = cast_validations(tables.stream("validations", files_per_batch))
    process_available_batches(
        validations.select("row_ord", "loaded_at", STATION, DAY, COUNT),
        update_report,
        lake,
        "loads",
    )
    return read_or_empty(
        spark, report_partition.path, f"{LOAD_METRICS_SCHEMA}, coverage_pct double"
    )


def compute_load_metrics(
    typed_validations: DataFrame, known_stations: DataFrame | MeasuredTable
) -> DataFrame:
    """Aggregate data quality metrics per ``load_date``. Rows with no match in ``known_stations`` are orphans."""
    load_date = F.col("loaded_at").cast("date")
    return (
        lookup_join(typed_validations, known_stations, [STATION], "left")
        .groupBy(load_date.alias("load_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("is_known")).alias("orphan_rows"),
            F.count_if(F.isnull(COUNT)).alias("missing_counts"),
            F.count_if(F.datediff(load_date, DAY) > LATE_AFTER_DAYS).alias("late_rows"),
        )
    )


def stream_silent_stops(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track when each stop last reported, and flag stops whose data is stale."""
    validations = Tables(spark, data_dir).stream("validations", files_per_batch)
    last_seen_df = last_reports(validations, range(first_year, last_year + 1))
    lake = Lake.at(spark, lake_dir)
    last_seen_table = KeyedTable(
        lake.quality_report("last_reports"), LAST_SEEN_SCHEMA, STOP
    )
    process_available_batches(
        last_seen_df,
        lambda batch_df, _: last_seen_table.upsert(batch_df),
        lake,
        "last_reports",
        output_mode="update",
    )
    return flag_stale_stops(last_seen_table.read(spark))


def last_reports(validations: DataFrame, years: range) -> DataFrame:
    """Return each stop's ``last_day`` and the station of its first row that day, for batch or streaming input."""
    # Bitwise NOT reverses the sort order of row_ord and, unlike negation, cannot overflow.
    sort_key = F.struct(DAY, F.bitwise_not("row_ord"))
    return (
        get_dated_validations(validations.dropna(subset=STOP), years)
        .groupBy(*STOP)
        .agg(F.max(DAY).alias("last_day"), F.max_by(STATION, sort_key).alias(STATION))
    )


def flag_stale_stops(last_seen_df: DataFrame) -> DataFrame:
    """Add the days since each stop last reported, relative to the latest date across stops, and a staleness flag."""
    days_since_report = F.datediff(
        last_seen_df.agg(F.max("last_day")).scalar(), "last_day"
    ).cast("bigint")
    return last_seen_df.withColumns(
        {
            "silent_days": days_since_report,
            "is_silent": days_since_report > STALE_AFTER_DAYS,
        }
    )
