"""Tests for partitioning the stored silver table when building the gold ranking."""

from stepfree.operators import sizing
from stepfree.plans.layers import gold
from stepfree.plans.layers.silver import build_silver
from tests.builders import small_network, write_tables


def test_silver_is_aggregated_in_size_bounded_partitions(
    spark, data_dir, lake, monkeypatch
):
    build_silver(spark, write_tables(data_dir, **small_network()), lake_dir=lake.root)
    original_rank_silver = gold.rank_silver
    partition_counts = []

    def rank_silver_spy(silver):
        partition_counts.append(silver.rdd.getNumPartitions())
        return original_rank_silver(silver)

    monkeypatch.setattr(gold, "rank_silver", rank_silver_spy)
    monkeypatch.setattr(sizing, "PARQUET_BYTES_PER_TASK", 1000)
    assert gold.write_gold(spark, lake).rows == 5
    assert partition_counts[0] > 3
