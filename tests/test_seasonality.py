"""Tests for task sizing in the seasonal decomposition."""

from pyspark.sql import functions as F

from stepfree.operators import sizing
from stepfree.plans.models.seasonality import decompose


def test_task_size_stays_bounded_with_many_stations(spark, monkeypatch):
    monkeypatch.setattr(sizing, "WINDOW_ROWS_PER_TASK", 500)
    daily_traffic_df = spark.range(12_000).selectExpr(
        "id div 10 as id_zdc",
        "date_add(date'2024-01-01', int(id % 10)) as traffic_day",
        "100d as traffic",
    )
    partition_counts_df = (
        decompose(daily_traffic_df, 7)
        .days.groupBy(F.spark_partition_id())
        .agg(F.count("residual"))
    )
    rows_per_task = [row_count for _, row_count in partition_counts_df.collect()]
    assert sum(rows_per_task) == 12_000
    assert max(rows_per_task) < 1000
