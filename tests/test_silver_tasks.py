"""Tests for task sizing in the silver layer when there are too many rated stop areas to broadcast."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stepfree.operators import sizing
from stepfree.operators.joins import ROWS_PER_SALT, ROWS_PER_SALT_SETTING
from stepfree.plans.layers.silver import build_silver
from stepfree.session import overridden
from stepfree.streaming.silver import stream_silver
from tests.builders import make_stop_area, rating, make_validation, write_tables


@pytest.mark.parametrize("job", [build_silver, stream_silver])
def test_task_size_stays_bounded_with_many_validations(
    spark, data_dir, lake, as_if_large, monkeypatch, job
):
    monkeypatch.setattr(sizing, "PARQUET_BYTES_PER_TASK", 500)
    stations = range(1, 601)
    input_dir = write_tables(
        data_dir,
        validations=[make_validation(station, 5) for station in stations],
        stop_areas=[make_stop_area(str(station), str(station)) for station in stations],
        accessibility=[rating(station, 1) for station in stations],
    )
    assert job(spark, input_dir, lake_dir=lake.root).count() == 600
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in Path(lake.path("silver")).rglob("*.parquet")
        )
        < 100
    )


@pytest.mark.parametrize("job", [build_silver, stream_silver])
def test_skewed_station_is_split_across_tasks(
    spark, data_dir, lake, as_if_large, monkeypatch, job
):
    monkeypatch.setattr(sizing, "HOT_ROWS_PER_PIECE", 10)
    input_dir = write_tables(
        data_dir,
        validations=[make_validation(1, 5)] * 600,
        stop_areas=[make_stop_area("1", "1")],
        accessibility=[rating(1, 1)],
    )
    with overridden(spark, {ROWS_PER_SALT_SETTING: ROWS_PER_SALT}):
        assert job(spark, input_dir, lake_dir=lake.root).count() == 600
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in Path(lake.path("silver")).rglob("*.parquet")
        )
        < 300
    )
