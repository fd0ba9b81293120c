"""Tests for file listing overhead when reading many bronze count files."""

from pathlib import Path

from stepfree.plans.ingest.archives import read_count_files
from tests.builders import parquet_bytes


def test_partition_discovery_uses_one_task_per_core(spark, lake):
    sc = spark.sparkContext
    num_partitions = 40 + sc.defaultParallelism
    for index in range(num_partitions):
        partition_dir = Path(lake.count_files, "years=2024", f"file=f{index}")
        partition_dir.mkdir(parents=True)
        (partition_dir / "part.parquet").write_bytes(parquet_bytes(record_no=[0]))
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        bronze_df = read_count_files(spark, lake.count_files)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert bronze_df.count() == num_partitions
    tracker = sc.statusTracker()
    (job_id,) = tracker.getJobIdsForGroup("listing")
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks == sc.defaultParallelism
