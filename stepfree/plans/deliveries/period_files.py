"""Schema audit of the stored period files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.operators.joins import lookup_join
from stepfree.sources.count_files import KEY_PREFIX
from stepfree.sources.period_files import describe_columns
from stepfree.sources.tables import Tables
from stepfree.storage.scratch import materialize


def period_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns and types of every stored period file and flag type drift."""
    return find_type_drift(Tables(spark, data_dir).bronze_objects)


def find_type_drift(objects: DataFrame) -> DataFrame:
    """Return one row per bronze object and column, with ``drifts`` set if the column's type varies across objects."""
    columns = materialize(
        describe_columns(objects.filter(F.col("object_key").startswith(KEY_PREFIX)))
    )
    drift_flags = columns.groupBy("column_name").agg(
        (F.min("column_type") != F.max("column_type")).alias("drifts")
    )
    return lookup_join(columns, drift_flags, ["column_name"]).select(
        *columns.columns, "drifts"
    )
