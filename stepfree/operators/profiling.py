"""Generic data profiling: missing values, duplicate keys and named data quality checks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from stepfree.functions.numbers import percentage


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type and missing value count, using a single scan."""
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).cast("bigint").alias("column_no"),
            F.lit(field.dataType.simpleString().removesuffix("_ntz")).alias(
                "data_type"
            ),
            F.count("*").alias("row_count"),
            F.count_if(_is_missing(field)).alias("missing_values"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    profile = df.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )
    return profile.withColumn("missing_pct", percentage("missing_values", "row_count"))


def _is_missing(field: StructField) -> Column:
    column = F.col(f"`{field.name}`")
    return (
        column.isNull() | F.isnan(column)
        if isinstance(field.dataType, DoubleType | FloatType)
        else column.isNull()
    )


def key_frequencies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` for each combination of ``keys``. Null keys are grouped together."""
    return df.groupBy(*keys).agg(F.count("*").alias("row_count"))


def run_checks(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Evaluate named aggregates in one pass and return rows of ``check_name`` and ``check_value``."""
    results = df.agg(
        *(check.cast("double").alias(name) for name, check in checks.items())
    )
    return results.unpivot([], list(checks), "check_name", "check_value")
