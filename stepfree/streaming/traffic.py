"""Incremental weekly traffic aggregation, where late-arriving corrections replace earlier counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.functions.dates import week_start
from stepfree.functions.numbers import total
from stepfree.operators.dedup import last_per_key
from stepfree.operators.joins import measured
from stepfree.operators.sizing import limit_task_size
from stepfree.plans.terms import (
    ARRIVAL_ORDER,
    CATEGORY,
    COUNT,
    DAY,
    STATION,
    STOP,
    get_dated_validations,
)
from stepfree.sources.tables import Tables
from stepfree.storage.keyed import KeyedTable
from stepfree.storage.lake import Lake
from stepfree.streaming.runner import process_available_batches

WEEK_KEY = [STATION, "week_start"]
COUNT_KEY = [*WEEK_KEY, DAY, *STOP, CATEGORY]
WEEKLY_SCHEMA = (
    f"{STATION} bigint, week_start date, traffic double, days_reported bigint"
)
COUNT_SCHEMA = f"""
    {STATION} bigint, week_start date, {DAY} date, code_stif_res string, code_stif_arret string, {CATEGORY} string,
    loaded_at timestamp_ntz, row_ord bigint, {COUNT} double
"""


def stream_weekly_traffic(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each station's weekly traffic with the validations that have arrived since the last run."""
    tables = Tables(spark, data_dir)
    lake = Lake.at(spark, lake_dir)
    validations = get_dated_validations(
        tables.stream("validations", files_per_batch)
    ).dropna(subset=STATION)
    counts = validations.withColumn("week_start", week_start(DAY)).select(
        *COUNT_KEY, *ARRIVAL_ORDER, COUNT
    )
    with limit_task_size(tables.validations):
        process_available_batches(
            counts,
            lambda batch_df, _: upsert_weekly_traffic(batch_df, lake),
            lake,
            "weekly_traffic",
        )
    return weekly_traffic(lake).read(spark)


def upsert_weekly_traffic(counts: DataFrame, lake: Lake) -> None:
    """Upsert the latest count per key, and recompute only the station-weeks affected by the batch."""
    counts_table = KeyedTable(
        lake.metadata("state", "standing_counts"),
        COUNT_SCHEMA,
        COUNT_KEY,
        _deduplicate_counts,
    )
    affected_weeks = measured(
        counts.groupBy(*WEEK_KEY).count(), arrivals=F.sum("count")
    )
    if not affected_weeks.count:
        return
    counts_table.upsert(counts, affected_weeks.metrics["arrivals"])

    # Count distinct days with a weekday bitmask to avoid a second shuffle.
    weekday_bit = F.call_function("shiftleft", F.lit(1), F.weekday(DAY))
    days_reported = (
        F.bit_count(F.bit_or(weekday_bit)).cast("bigint").alias("days_reported")
    )
    weekly_totals = counts_table.aggregate_groups(
        affected_weeks.rows.select(*WEEK_KEY),
        total(COUNT).alias("traffic"),
        days_reported,
    )
    weekly_traffic(lake).upsert(weekly_totals)


def weekly_traffic(lake: Lake) -> KeyedTable:
    """Return the gold weekly traffic table, keyed by station and week."""
    return KeyedTable(lake.path("gold", "weekly_traffic"), WEEKLY_SCHEMA, WEEK_KEY)


def _deduplicate_counts(counts: DataFrame) -> DataFrame:
    return last_per_key(counts, COUNT_KEY, ARRIVAL_ORDER, [*ARRIVAL_ORDER, COUNT])
