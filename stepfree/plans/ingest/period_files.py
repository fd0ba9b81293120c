"""Jobs that union the period files written by a legacy loader into one typed table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.defaults import YEAR
from stepfree.plans.terms import DAY, cast_validations
from stepfree.sources import count_files
from stepfree.sources.period_files import list_files, read_as_text, scan_as_text
from stepfree.sources.tables import Tables

CURRENT_COLUMNS = [name for name in count_files.COLUMNS if name != "id_refa_lda"]


def union_period_files(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Union a year's stored period files, allowing for different schemas.

    Station IDs and counts are cast to numbers. Codes remain strings, even if a file stored them as numbers.
    """
    matching_files = Tables(spark, data_dir).bronze_objects.filter(
        _matches_period_file_key(year)
    )
    return cast_validations(read_as_text(matching_files, CURRENT_COLUMNS)).drop(DAY)


def scan_period_folder(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Union a year's period files from the ``bronze/`` directory instead of the objects table."""
    matching_files = list_files(spark, data_dir).filter(_matches_period_file_key(year))
    return cast_validations(
        scan_as_text(matching_files, data_dir, CURRENT_COLUMNS)
    ).drop(DAY)


def _matches_period_file_key(year: int) -> Column:
    """Return a predicate that selects a year's period files by object key, without opening them."""
    key = F.col("object_key")
    return key.startswith(count_files.KEY_PREFIX) & key.contains(str(year))
