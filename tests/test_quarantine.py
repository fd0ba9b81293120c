"""Tests for quality checks on tables with too many duplicate keys to broadcast."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stepfree.operators import joins, sizing
from stepfree.plans.quality.quarantine import apply_quality_checks
from stepfree.session import overridden
from stepfree.sources.tables import Tables
from tests.builders import make_df, make_validation, write_tables
from tests.support import assert_same_rows


def test_unique_rows_are_not_shuffled(spark, data_dir, as_if_large):
    rows = [
        make_validation(1, 5, stop=str(stop), category=None)
        for stop in [0, *range(200)]
    ]
    checked_df = apply_quality_checks(
        Tables(spark, write_tables(data_dir, validations=rows)).validations,
        range(2024, 2025),
    )
    checked_rows = checked_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((row.row_ord, row.problems) for row in checked_rows) == [
        (n, "repeat" * (n == 2)) for n in range(1, 202)
    ]
    assert len({row.task for row in checked_rows if row.row_ord > 2}) == 1


@pytest.mark.parametrize("words", [1, 1024])
def test_sparse_join_is_exact_regardless_of_bitmap_saturation(
    spark, as_if_large, monkeypatch, words
):
    monkeypatch.setattr(joins, "BITMAP_WORDS", words)
    facts_df = make_df(spark, "key int", [(key,) for key in [None, 7, *range(300)]])
    lookup_df = make_df(
        spark,
        "key int, label string",
        [(key, f"of {key}") for key in [None, *range(0, 400, 7)]],
    )
    expected_df = joins.null_safe_join(facts_df, lookup_df, ["key"], "left")
    assert_same_rows(joins.sparse_left_join(facts_df, lookup_df, ["key"]), expected_df)


def test_limit_task_size_scales_partitions_with_input_and_keeps_stricter_settings(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(sizing, "PARQUET_BYTES_PER_TASK", 1000)
    validations_df = Tables(spark, sample_dir).validations
    input_bytes = sum(
        Path(file.removeprefix("file:")).stat().st_size
        for file in validations_df.inputFiles()
    )
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    with overridden(
        spark, {"spark.sql.files.maxPartitionBytes": "500b"}
    ), sizing.limit_task_size(validations_df):
        assert int(spark.conf.get("spark.sql.shuffle.partitions")) == -(
            -input_bytes // 1000
        )
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "500"
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
