"""Parquet writers that preserve existing data until the new data is fully written.

Overwrites use Spark's dynamic partition overwrite: the job writes to a staging directory and replaces the
partitions only on commit. A job that fails before committing leaves the table unchanged.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stepfree.session import overridden
from stepfree.storage import files
from stepfree.storage.lake import TablePartition

log = logging.getLogger(__name__)

COMPRESSION = "snappy"
OPEN_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class WriteReport:
    """Output metrics of a write. Rows are counted during the write to avoid a second pass."""

    path: str
    rows: int
    columns: int


def replace_partitions(
    df: DataFrame,
    table: str,
    partition_by: Sequence[str],
    counted: Column | None = None,
) -> WriteReport:
    """Overwrite the partitions of ``table`` that are present in ``df``, leaving all others unchanged.

    If ``counted`` is given, the report counts only the rows that match that predicate.
    """
    row_count = F.count("*") if counted is None else F.count_if(counted)
    return _build_write_report(
        table, _overwrite(df, table, partition_by, row_count.alias("rows"))["rows"], df
    )


def replace_named_partitions(
    df: DataFrame, table: str, column: str, values: Sequence[int | str]
) -> WriteReport:
    """Overwrite exactly the partitions listed in ``values``, truncating any that have no rows in ``df``."""
    return _build_write_report(
        table, _overwrite_named_partitions(df, table, column, values), df
    )


def replace_slice(df: DataFrame, target: TablePartition) -> WriteReport:
    """Overwrite a single partition with ``df``."""
    partition_df = df.withColumn(target.column, F.lit(target.value))
    return _build_write_report(
        target.path,
        _overwrite_named_partitions(
            partition_df, target.table, target.column, [target.value]
        ),
        df,
    )


def append_if_absent(df: DataFrame, table: str, key: str) -> None:
    """Append only the rows whose ``key`` is not already in the table, making the append idempotent."""
    new_rows_df = df.join(
        read_or_empty(df.sparkSession, table, df.schema), key, "left_anti"
    )
    new_rows_df.write.parquet(table, mode="append", compression=COMPRESSION)


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist yet."""
    return (
        spark.read.schema(schema).parquet(path)
        if files.exists(spark, path)
        else create_empty_df(spark, schema)
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame without starting a Python worker."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(F.lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def _overwrite_named_partitions(
    df: DataFrame, table: str, column: str, values: Sequence[int | str]
) -> int:
    count_exprs = [
        F.count_if(F.col(column) == value).alias(f"slice_{value}") for value in values
    ]
    # Let tasks keep one writer open per partition. Otherwise Spark sorts all rows, even for a single partition.
    with overridden(df.sparkSession, {OPEN_WRITERS_SETTING: len(values) + 1}):
        row_counts = _overwrite(df, table, [column], *count_exprs)
    for value in values:
        if not row_counts[f"slice_{value}"]:
            empty_df = df.drop(column).limit(0)
            empty_df.write.parquet(
                TablePartition(table, column, value).path,
                mode="overwrite",
                compression=COMPRESSION,
            )
    return sum(row_counts.values())


def _overwrite(
    df: DataFrame, table: str, partition_by: Sequence[str], *metrics: Column
) -> dict[str, int]:
    observation = Observation()
    observed_df = df.observe(observation, *metrics)
    writer = observed_df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(
        table, mode="overwrite", partitionBy=list(partition_by), compression=COMPRESSION
    )
    return observation.get


def _build_write_report(path: str, row_count: int, df: DataFrame) -> WriteReport:
    report = WriteReport(path, row_count, len(df.columns))
    log.info(
        "Wrote %d rows and %d columns to %s", report.rows, report.columns, report.path
    )
    return report
