"""Incremental updates of the gold ranking from the validations stream."""

from pyspark.sql import DataFrame, SparkSession

from stepfree.defaults import YEAR
from stepfree.functions.numbers import total
from stepfree.plans.layers.gold import GOLD_SCHEMA
from stepfree.plans.priority import (
    GOLD_COLUMNS,
    STATION_GRAIN,
    TOTAL,
    first_counts,
    rank_stations,
)
from stepfree.plans.terms import (
    CATEGORY,
    COUNT,
    STATION,
    filter_by_file_year,
    cast_validations,
    select_worst_areas,
)
from stepfree.sources.tables import Tables
from stepfree.storage.keyed import KeyedTable
from stepfree.storage.lake import Lake
from stepfree.storage.writers import read_or_empty, replace_slice
from stepfree.streaming.runner import process_available_batches

COUNT_KEY = [STATION, *STATION_GRAIN]
COUNT_SCHEMA = (
    f"{STATION} bigint, jour string, {CATEGORY} string, row_ord bigint, {COUNT} double"
)
TOTAL_SCHEMA = f"{STATION} bigint, {TOTAL} double"


def stream_priority_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    year: int = YEAR,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the stored ranking with the validations that have arrived since the last run."""
    tables = Tables(spark, data_dir)
    lake = Lake.at(spark, lake_dir)
    worst_areas = select_worst_areas(tables.stop_areas, tables.accessibility)
    validations = filter_by_file_year(
        tables.stream("validations", files_per_batch), year
    )
    counts = (
        cast_validations(validations)
        .select("row_ord", STATION, *STATION_GRAIN, COUNT)
        .dropna(subset=STATION)
    )
    process_available_batches(
        counts,
        lambda batch_df, _: update_ranking(batch_df, worst_areas, lake, year),
        lake,
        f"ranking_{year}",
    )
    return read_or_empty(spark, lake.gold(year).path, GOLD_SCHEMA)


def update_ranking(
    batch_df: DataFrame, worst_areas: DataFrame, lake: Lake, year: int
) -> None:
    """Upsert a batch into the deduplicated counts, recompute the affected station totals, and rebuild the ranking.

    The row with the lowest ``row_ord`` is kept for each key, regardless of arrival order. Totals are recomputed
    rather than incremented, so applying a batch is idempotent. The ranking, one row per station, is overwritten
    in full because a change to one total can shift every rank.
    """
    counts_table = KeyedTable(
        lake.metadata("state", f"first_counts_{year}"),
        COUNT_SCHEMA,
        COUNT_KEY,
        first_counts,
    )
    totals_table = KeyedTable(
        lake.metadata("state", f"totals_{year}"), TOTAL_SCHEMA, [STATION]
    )
    counts_table.upsert(batch_df)
    totals_table.upsert(
        counts_table.read_groups(batch_df.select(STATION))
        .groupBy(STATION)
        .agg(total(COUNT).alias(TOTAL))
    )
    ranking = rank_stations(
        totals_table.read(batch_df.sparkSession).join(worst_areas, STATION)
    )
    replace_slice(ranking.select(*GOLD_COLUMNS), lake.gold(year))
