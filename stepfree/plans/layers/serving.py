"""Expose the gold layer as an external table for SQL dashboards."""

from pyspark.sql import DataFrame, SparkSession

from stepfree.defaults import YEAR
from stepfree.plans.layers.gold import GOLD_SCHEMA
from stepfree.plans.priority import priority_ranking
from stepfree.storage import files
from stepfree.storage.lake import Lake
from stepfree.storage.writers import replace_slice

TABLE_NAME = "pmr_priority_ranking"

PRIORITY_BANDS_SQL = """
    SELECT score_pmr,
           count(*) AS stations,
           sum(total_validations) AS total_validations,
           min(rank_priorite) AS first_rank,
           max(rank_priorite) AS last_rank,
           min_by(id_zdc, rank_priorite) AS top_id_zdc,
           min_by(zdaname, rank_priorite) AS top_zdaname
    FROM IDENTIFIER(:ranking)
    GROUP BY score_pmr
"""


def serve_priority_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    year: int = YEAR,
    table: str = TABLE_NAME,
) -> DataFrame:
    """Register gold as an external table, and return a summary of stations and ranks by score.

    If the year's gold data doesn't exist yet, the ranking is computed and written first.
    """
    gold = Lake.at(spark, lake_dir).gold(year)
    if not gold.exists(spark):
        replace_slice(priority_ranking(spark, data_dir, year=year), gold)
    register_ranking(spark, gold.path, table)
    return spark.sql(PRIORITY_BANDS_SQL, args={"ranking": table})


def register_ranking(
    spark: SparkSession, gold_path: str, table: str = TABLE_NAME
) -> None:
    """Create or update an external table at ``gold_path``. Call again to pick up rewritten or moved data.

    The table is external, so dropping it doesn't delete the files.
    """
    sql_args = {"ranking": table, "folder": files.absolute(spark, gold_path)}
    if not spark.catalog.tableExists(table):
        spark.sql(
            f"CREATE TABLE IDENTIFIER(:ranking) ({GOLD_SCHEMA}) USING parquet LOCATION :folder",
            args=sql_args,
        )
    elif spark.catalog.getTable(table).tableType == "EXTERNAL":
        spark.sql(
            "ALTER TABLE IDENTIFIER(:ranking) SET LOCATION :folder", args=sql_args
        )
    else:
        raise ValueError(f"{table} already exists and is not an external table")
    spark.catalog.refreshTable(table)
