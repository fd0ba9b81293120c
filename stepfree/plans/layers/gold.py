"""Gold layer: the station priority ranking, built from the stored silver table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.defaults import INCLUDED_STOP_TYPES, YEAR
from stepfree.functions.numbers import total
from stepfree.operators.sizing import limit_task_size
from stepfree.plans.layers.silver import build_silver
from stepfree.plans.priority import GOLD_COLUMNS, STATION_GRAIN, TOTAL, rank_stations
from stepfree.plans.terms import (
    AREA_LABELS,
    COUNT,
    LEVEL,
    LEVEL_NAME,
    SCORE_COLUMN_MAPPING,
    STATION,
    worst_area_order,
)
from stepfree.storage.lake import Lake
from stepfree.storage.writers import WriteReport, replace_slice

GOLD_SCHEMA = """
    id_zdc bigint, score_pmr bigint, score_pmr_label string, zdaname string, zdatown string, zdatype string,
    total_validations double, rank_priorite bigint
"""


def build_gold(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    year: int = YEAR,
    kept_types: Sequence[str] = INCLUDED_STOP_TYPES,
    reuse_silver: bool = False,
) -> DataFrame:
    """Rank stations by priority for accessibility upgrades and write the ranking to gold.

    Silver is built first unless ``reuse_silver`` is true, in which case the lake's existing silver table is used.
    """
    lake = Lake.at(spark, lake_dir)
    if not reuse_silver:
        build_silver(
            spark, data_dir, lake_dir=lake.root, year=year, kept_types=kept_types
        )
    write_gold(spark, lake, year)
    return lake.gold(year).read(spark)


def write_gold(spark: SparkSession, lake: Lake, year: int = YEAR) -> WriteReport:
    """Overwrite the gold partition for ``year``. Raises an error if its silver partition does not exist."""
    silver = lake.silver(year).read(spark)
    with limit_task_size(silver):
        return replace_slice(rank_silver(silver), lake.gold(year))


def rank_silver(silver: DataFrame, grain: Sequence[str] = STATION_GRAIN) -> DataFrame:
    """Return one ranked row per station, deduplicating counts by ``grain`` to undo the fan-out across rated areas.

    Silver is scanned once: one grouping set selects the first count per grain, and the other the distinct rated areas.
    """
    area_cols = ["area_ord", "rating_ord", LEVEL, LEVEL_NAME, *AREA_LABELS]
    grouped = silver.groupingSets(
        [[STATION, *grain], [STATION, *area_cols]], STATION, *grain, *area_cols
    )
    deduplicated = grouped.agg(F.min_by(COUNT, "validation_ord").alias(COUNT))
    is_count_row = F.isnull("area_ord")
    worst_area = F.min_by(
        F.struct(*area_cols), F.when(~is_count_row, F.struct(*worst_area_order()))
    )
    stations = deduplicated.groupBy(STATION).agg(
        total(F.when(is_count_row, F.col(COUNT))).alias(TOTAL),
        worst_area.alias("worst"),
    )
    scored = stations.select(STATION, TOTAL, "worst.*").withColumnsRenamed(
        SCORE_COLUMN_MAPPING
    )
    return rank_stations(scored).select(*GOLD_COLUMNS)
