"""End-to-end pipeline from ingestion to gold, run as resumable stages."""

import logging
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.defaults import INCLUDED_STOP_TYPES, YEAR
from stepfree.errors import BadInputError
from stepfree.plans.ingest.archives import load_listed_archives
from stepfree.plans.ingest.exports import load_snapshot
from stepfree.plans.layers.bronze import bronze_export, read_bronze_validations
from stepfree.plans.layers.gold import GOLD_SCHEMA, write_gold
from stepfree.plans.layers.silver import write_silver
from stepfree.sources.exports import ACCESSIBILITY, STOP_AREAS
from stepfree.sources.tables import Tables
from stepfree.storage.lake import Lake
from stepfree.storage.writers import WriteReport, read_or_empty

log = logging.getLogger(__name__)

INGESTION_STAGES = ("validations", STOP_AREAS, ACCESSIBILITY)
# Maps each stage, in execution order, to its upstream stages.
STAGE_DEPENDENCIES = {
    **dict.fromkeys(INGESTION_STAGES, ()),
    "silver": INGESTION_STAGES,
    "gold": ("silver",),
}

RUN_LOG_SCHEMA = "step int, stage string, path string, row_count bigint, column_count int, finished_at timestamp"


def refresh_all_layers(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    year: int = YEAR,
    kept_types: Sequence[str] = INCLUDED_STOP_TYPES,
    run_id: str | None = None,
    only: str | None = None,
) -> DataFrame:
    """Ingest the archives and exports, build the silver and gold layers, and return the gold table.

    Calling again with the same year and ``run_id`` resumes that run: a stage is skipped if it completed after
    its upstream stages. ``only`` reruns a single stage. A stage failure aborts the remaining stages.
    """
    if only is not None and only not in STAGE_DEPENDENCIES:
        raise BadInputError(
            f"Unknown stage {only!r}; the stages are {', '.join(STAGE_DEPENDENCIES)}"
        )
    lake = Lake.at(spark, lake_dir)
    run_id = run_id or uuid.uuid4().hex
    stages = _build_stages(Tables(spark, data_dir), lake, year, kept_types)
    steps = dict(
        read_run_log(spark, lake, year, run_id)
        .groupBy("stage")
        .agg(F.max("step"))
        .collect()
    )
    for stage in [only] if only else STAGE_DEPENDENCIES:
        is_up_to_date = stage in steps and all(
            steps.get(upstream, 0) < steps[stage]
            for upstream in STAGE_DEPENDENCIES[stage]
        )
        if is_up_to_date and not only:
            log.info("Run %s has already finished %s", run_id, stage)
            continue
        log.info("Run %s starts %s", run_id, stage)
        report = stages[stage]()
        steps[stage] = max(steps.values(), default=0) + 1
        _record(spark, _run_log_path(lake, year, run_id), steps[stage], stage, report)
    return read_or_empty(spark, lake.gold(year).path, GOLD_SCHEMA)


def read_run_log(spark: SparkSession, lake: Lake, year: int, run_id: str) -> DataFrame:
    """Read the run log: one row per completed stage execution, with its output path and write metrics."""
    return read_or_empty(spark, _run_log_path(lake, year, run_id), RUN_LOG_SCHEMA)


def _build_stages(
    tables: Tables, lake: Lake, year: int, kept_types: Sequence[str]
) -> dict[str, Callable[[], WriteReport]]:
    spark = tables.spark

    def refresh_silver() -> WriteReport:
        stop_areas = bronze_export(spark, lake, STOP_AREAS)
        ratings = bronze_export(spark, lake, ACCESSIBILITY)
        return write_silver(
            read_bronze_validations(spark, lake, year),
            stop_areas,
            ratings,
            lake,
            year,
            kept_types,
        )

    def ingest_validations() -> WriteReport:
        return load_listed_archives(
            tables.archive_manifest, tables.archive_downloads, lake.count_files
        )

    return {
        "validations": ingest_validations,
        STOP_AREAS: lambda: load_snapshot(
            tables.json_exports, STOP_AREAS, lake.export(STOP_AREAS)
        ),
        ACCESSIBILITY: lambda: load_snapshot(
            tables.json_exports, ACCESSIBILITY, lake.export(ACCESSIBILITY)
        ),
        "silver": refresh_silver,
        "gold": lambda: write_gold(spark, lake, year),
    }


def _run_log_path(lake: Lake, year: int, run_id: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9._-]+", run_id):
        raise BadInputError(
            f"A run id may hold only letters, digits, dots, dashes and underscores, not {run_id!r}"
        )
    return lake.metadata("runs", f"data_year={year}", f"run_id={run_id}")


def _record(
    spark: SparkSession, run_log: str, step: int, stage: str, report: WriteReport
) -> None:
    entry = spark.range(1, numPartitions=1).select(
        F.lit(step).alias("step"),
        F.lit(stage).alias("stage"),
        F.lit(report.path).alias("path"),
        F.lit(report.rows).cast("bigint").alias("row_count"),
        F.lit(report.columns).alias("column_count"),
        F.current_timestamp().alias("finished_at"),
    )
    entry.write.parquet(run_log, mode="append")
