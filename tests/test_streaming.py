"""Tests that streaming jobs match batch results regardless of arrival order, batching and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stepfree.catalog import JOBS
from stepfree.plans.layers.silver import SILVER_COLUMNS
from stepfree.session import overridden
from stepfree.streaming import monitors, ranking, ratings, runner, silver, traffic
from stepfree.streaming.archives import ingest_archives_incrementally
from tests.builders import (
    make_archive,
    count_file,
    make_download,
    make_page,
    rating,
    small_network,
    make_validation,
    write_tables,
)
from tests.support import assert_same_rows

STREAMS = {
    "stream_silver": ("validations", silver),
    "stream_priority_ranking": ("validations", ranking),
    "stream_weekly_traffic": ("validations", traffic),
    "stream_quality_monitor": ("validations", monitors),
    "stream_silent_stops": ("validations", monitors),
    "stream_current_ratings": ("json_exports", ratings),
}


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with overridden(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def simulate_crash_before_commit(stream, process_batch, *args, **kwargs):
    """Process a micro-batch, then fail before Spark commits it so that the next run replays it."""

    def process_and_fail(batch_df, batch_id):
        process_batch(batch_df, batch_id)
        raise OSError("lost power")

    runner.process_available_batches(stream, process_and_fail, *args, **kwargs)


@pytest.mark.parametrize("name", STREAMS)
def test_single_row_increment_after_large_load_writes_few_rows(
    spark, data_dir, lake, name
):
    def ingest_and_count_rows(stations, first_ord):
        days = [f"2024-01-{day:02}" for day in range(1, 21 if len(stations) > 1 else 2)]
        rows = [
            make_validation(station, 5, day=day, stop=str(station))
            for station in stations
            for day in days
        ]
        write_tables(
            data_dir,
            validations=[
                {**row, "row_ord": row_ord}
                for row_ord, row in enumerate(rows, first_ord)
            ],
            json_exports=[
                make_page(
                    first_ord,
                    "accessibility",
                    [rating(station, 1) for station in stations],
                )
            ],
        )
        JOBS[name](spark, str(data_dir), lake_dir=lake.root)
        return {
            file: pq.read_metadata(file).num_rows
            for file in Path(lake.root).rglob("*.parquet")
        }

    write_tables(data_dir, **{**small_network(), "validations": []})
    counts_before = ingest_and_count_rows(range(1, 300), first_ord=1)
    counts_after = ingest_and_count_rows([1], first_ord=0)
    assert (
        0
        < sum(
            row_count
            for file, row_count in counts_after.items()
            if file not in counts_before
        )
        <= 7
    )


def test_stream_silver_writes_all_columns_and_is_idempotent(spark, data_dir, lake):
    input_dir = write_tables(data_dir, **small_network())
    assert [
        JOBS["stream_silver"](spark, input_dir, lake_dir=lake.root).count()
        for _ in range(2)
    ] == [14, 14]
    (table_dir,) = Path(lake.path("silver")).iterdir()
    assert (
        spark.read.parquet(str(table_dir)).columns[: len(SILVER_COLUMNS)]
        == SILVER_COLUMNS
    )


def test_malformed_pages_are_quarantined_once(spark, data_dir, lake):
    pages = [
        make_page(1, "accessibility", "<html>"),
        make_page(2, "accessibility", [rating(1, 2)]),
        make_page(3, "stop_areas", None),
    ]
    for _ in range(2):
        ratings_df = JOBS["stream_current_ratings"](
            spark, write_tables(data_dir, json_exports=pages), lake_dir=lake.root
        )
        assert ratings_df.count() == 1
    assert_same_rows(
        spark.read.parquet(lake.quarantine("pages")).select("page_id", "body"),
        [(1, "<html>")],
    )


def test_archives_overwrite_only_older_files_regardless_of_arrival_order(
    spark, data_dir, lake
):
    def ingest_downloads(*downloads):
        input_dir = write_tables(data_dir, archive_downloads=list(downloads))
        return ingest_archives_incrementally(spark, input_dir, lake_dir=lake.root)

    def make_zip(**counts_by_file):
        return make_archive(
            *(
                (f"{name}_NB_FER.txt", count_file(*counts))
                for name, counts in counts_by_file.items()
            )
        )

    truncated = make_download(9, "a.zip", make_zip(a=[(1, 1)])[:-5], day=9)
    ingest_downloads(
        make_download(
            5, "a.zip", make_zip(a=[(1, 5), (1, "<5")], b=[(1, 6)], c=[(1, 7)]), day=5
        ),
        truncated,
    )
    older = make_download(7, "a.zip", make_zip(a=[(1, 99)], d=[(1, 8)]), day=1)
    newer = make_download(6, "b.zip", make_zip(b=[]), day=5)
    expected = [
        ("a", 5, 2, 1, 5.0),
        ("b", 6, 0, 0, 0.0),
        ("c", 5, 1, 0, 7.0),
        ("d", 7, 1, 0, 8.0),
    ]
    for batch in ([older, newer, truncated], [newer]):
        assert_same_rows(
            ingest_downloads(*batch),
            [(f"bronze/{name}_NB_FER.parquet", *rest) for name, *rest in expected],
        )
    (quarantined_row,) = spark.read.parquet(lake.quarantine("downloads")).collect()
    assert quarantined_row.download_id == 9
    assert "not an intact ZIP" in quarantined_row.problem
