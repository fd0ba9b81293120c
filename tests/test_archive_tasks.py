"""Tests for partitioning archive text across tasks."""

from pyspark.sql import functions as F

from stepfree.sources import delimited
from stepfree.sources.archives import inspect_archives
from stepfree.sources.count_files import get_file_versions
from stepfree.sources.tables import Tables
from tests.builders import make_archive, count_file, make_download, write_tables


def test_task_size_stays_bounded_for_large_input(spark, data_dir, monkeypatch):
    content = count_file((1, 5))
    monkeypatch.setattr(delimited, "TEXT_BYTES_PER_TASK", 8 * len(content))
    payload = make_archive(*((f"{index}_NB_FER.txt", content) for index in range(240)))
    input_dir = write_tables(
        data_dir, archive_downloads=[make_download(1, "a.zip", payload)]
    )
    downloads = Tables(spark, input_dir).archive_downloads
    blocks = delimited.read_blocks(
        downloads, get_file_versions(inspect_archives(downloads))
    )
    files_per_task = [
        num_files
        for _, num_files in blocks.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(files_per_task) == 240
    assert max(files_per_task) < 24
