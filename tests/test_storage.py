"""Tests for the write semantics and failure recovery of the storage layer."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stepfree.operators.dedup import last_per_key
from stepfree.storage import files, rewrites
from stepfree.storage.keyed import KeyedTable
from stepfree.storage.lake import TablePartition
from stepfree.storage.rewrites import rewrite_partition, read_committed_partition
from stepfree.storage.scratch import materialize, get_scratch_root
from stepfree.storage.writers import (
    OPEN_WRITERS_SETTING,
    WriteReport,
    append_if_absent,
    replace_slice,
)
from tests.builders import make_df
from tests.support import assert_same_rows

VERSIONS_SCHEMA = "key int, version int"


def test_overwrite_replaces_only_target_partition_and_returns_report(spark, lake):
    target = TablePartition(lake.root, "year", 1)
    other_partition = TablePartition(lake.root, "year", 2)
    replace_slice(spark.range(5), target)
    replace_slice(spark.range(1), other_partition)
    assert replace_slice(spark.range(7, 9), target) == WriteReport(
        target.path, rows=2, columns=1
    )
    assert_same_rows(spark.read.parquet(lake.root), [(7, 1), (8, 1), (0, 2)])
    assert spark.conf.get(OPEN_WRITERS_SETTING, None) is None


def test_overwrite_with_empty_dataframe_clears_partition(spark, lake):
    target = TablePartition(lake.root, "year", 1)
    replace_slice(spark.range(5), target)
    assert replace_slice(spark.range(5).filter("id < 0"), target).rows == 0
    assert target.read(spark).collect() == []


def test_failed_write_leaves_partition_unchanged(spark, lake):
    target = TablePartition(lake.root, "year", 1)
    replace_slice(spark.range(2), target)
    failing_df = spark.range(100).withColumn(
        "id", F.when(F.col("id") == 99, F.raise_error("late")).otherwise(F.col("id"))
    )
    with pytest.raises(Exception, match="late"):
        replace_slice(failing_df, target)
    assert_same_rows(target.read(spark), [(0,), (1,)])


def test_reading_missing_partition_raises(spark, lake):
    with pytest.raises(FileNotFoundError):
        lake.gold(2024).read(spark)


def test_append_if_absent_skips_existing_keys(spark, lake):
    append_if_absent(spark.range(2), lake.root, "id")
    append_if_absent(spark.range(3), lake.root, "id")
    assert_same_rows(spark.read.parquet(lake.root), [(0,), (1,), (2,)])


@pytest.fixture
def table(spark, lake):
    keyed_table = KeyedTable(
        lake.root,
        VERSIONS_SCHEMA,
        ["key"],
        lambda df: last_per_key(df, ["key"], ["version"], ["version"]),
    )
    keyed_table.upsert(
        make_df(spark, VERSIONS_SCHEMA, [(key, 5) for key in range(100)])
    )
    return keyed_table


def test_upsert_limits_write_amplification(spark, table):
    assert [
        table.upsert(make_df(spark, VERSIONS_SCHEMA, [(key, 3 + key)]))
        for key in range(6)
    ] == [1, 2, 3, 4, 5, 1]
    assert_same_rows(
        table.read_groups(make_df(spark, "key int", [(1,), (5,), (5,), (200,)])),
        [(1, 5), (5, 8)],
    )
    assert (
        table.upsert(
            make_df(spark, VERSIONS_SCHEMA, [(key, 9) for key in range(80, 120)])
        )
        == 120
    )
    assert_same_rows(
        table.read(spark), enumerate([5, 5, 5, 6, 7, 8, *[5] * 74, *[9] * 40])
    )


def test_upsert_failure_before_commit_leaves_table_unchanged(spark, table, monkeypatch):
    updates_df = make_df(spark, VERSIONS_SCHEMA, [(key, 6) for key in range(50)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "write_text", lambda *_: 1 / 0)
        table.upsert(updates_df)
    assert_same_rows(table.read(spark), enumerate([5] * 100))
    table.upsert(updates_df.filter("key = 0"))
    assert_same_rows(table.read(spark), enumerate([6, *[5] * 99]))


def test_in_place_partition_rewrite_recovers_from_interrupted_swap(
    spark, lake, monkeypatch
):
    target = TablePartition(lake.root, "name", "numbers")

    def append_row(row_id):
        rewrite_partition(
            read_committed_partition(spark, target, "id bigint").union(
                spark.range(row_id, row_id + 1)
            ),
            target,
        )

    def truncate_and_fail(df, _target):
        replace_slice(df.limit(0), target)
        raise OSError("lost power")

    append_row(0)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost power"):
        patch.setattr(rewrites, "replace_slice", truncate_and_fail)
        append_row(1)
    append_row(2)
    assert_same_rows(spark.read.parquet(lake.root).select("id"), [(0,), (1,), (2,)])


def test_materialize_checkpoints_under_scratch_root(spark):
    scratch_root = Path(get_scratch_root(spark).removeprefix("file:"))
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    assert materialize(spark.range(3)).count() == 3
    assert checkpoint_dir.is_relative_to(scratch_root)
    assert set(checkpoint_dir.iterdir()) - existing_checkpoints


@pytest.mark.parametrize(
    "master", ["yarn", "spark://cluster.example:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(session)
